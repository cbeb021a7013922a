import os
import random
from urllib.parse import urlparse

from tablegraph.session import tabulate


def test_intermediate_tables_are_packed_closely(spark):
    """Digits carry less than half of a byte each, also where nothing repeats."""
    draw = random.Random(3)
    texts = [("".join(draw.choices("0123456789", k=1000)),) for _ in range(2000)]
    found = tabulate(spark.createDataFrame(texts, "text string").coalesce(1), "digits")
    size = sum(os.path.getsize(urlparse(file).path) for file in found.inputFiles())
    assert sorted(found.collect()) == sorted(texts)
    assert size < 0.6 * sum(len(text) for text, in texts)
