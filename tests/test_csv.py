import datetime
import math

import pytest

from tablegraph.sources.csv import OBSERVATION_UPLOAD_LAYOUT, parse_lines, read_csv_lines, scan_csv
from tablegraph.plans import uploads

HEADER = ",".join(name for name, _ in OBSERVATION_UPLOAD_LAYOUT)


def record(obs_id="1", site="s1", ts="2026-01-02 03:04:05", values=None, target="0.5", note=""):
    values = values or ["0.1"] * 15
    return ",".join([obs_id, site, ts, *values, target, note])


def parse(spark, lines):
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_no int, line string")
    parsed = parse_lines(df)
    return {r.line_no: r for r in parsed.accepted.collect()}, {r.line_no for r in parsed.rejected.collect()}


def test_accepts_values_and_marks_missing(spark):
    # Lines made up for the test; the note holds a quoted comma and an accent.
    lines = [
        HEADER,
        record(values=["NaN", "Inf", "-Inf", "NA", "", "1e-05", "-2.5", ".5", "3."] + ["1"] * 6,
               note='"fan noise, loose"'),
        record(obs_id="", site=" S0412 ", note="café ") + "\r",
        "",
        HEADER,
    ]
    ok, bad = parse(spark, lines)
    assert set(ok) == {2, 3} and not bad
    r = ok[2]
    assert math.isnan(r.feature_1) and r.feature_2 == math.inf and r.feature_3 == -math.inf
    assert r.feature_4 is None and r.feature_5 is None and r.feature_6 == 1e-05 and r.feature_8 == 0.5
    assert r.note == "fan noise, loose" and r.recorded_at == datetime.datetime(2026, 1, 2, 3, 4, 5)
    assert ok[3].obs_id is None and ok[3].site == " S0412 " and ok[3].note == "café "


def test_rejects_dirty_lines(spark):
    # Deliberately corrupted lines, made up for the test.
    lines = [
        record(values=["n/a"] + ["1"] * 14),
        record(values=["1.2.3"] + ["1"] * 14),
        record(values=["--"] + ["1"] * 14),
        record(ts="31/02/2026 25:61"),
        record(ts="2026-02-30 10:00:00"),
        record(obs_id="12x"),
        "1,s1,2026-01-02 03:04:05,0.1,0.2",
        record() + ",extra",
        record(obs_id="99999999999999999999"),
    ]
    ok, bad = parse(spark, lines)
    assert not ok and bad == set(range(1, len(lines) + 1))


def test_files_round_trip_through_lines(spark, tmp_path):
    folder = tmp_path / "upload" / "0000"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(HEADER + "\n" + record(obs_id="7") + "\n\n" + record(obs_id="8") + "\n")
    lines = read_csv_lines(spark, str(tmp_path), base=str(tmp_path)).orderBy("line_no").collect()
    assert [(l.file_name, l.line_no) for l in lines] == [("upload/0000/a.csv", i) for i in range(1, 5)]
    scanned = scan_csv(spark, str(tmp_path)).collect()
    assert [r.obs_id for r in scanned] == [7, 8]


def test_ingest_of_upload_table(spark, sf001, tmp_path):
    accepted = uploads.csv_ingest(spark, sf001, str(tmp_path / "out"))
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    lines = spark.read.parquet(f"{sf001}/csv_lines.parquet")
    header_or_blank = lines.where(
        (lines.line == HEADER) | (lines.line == "") | (lines.line == HEADER + "\r")).count()
    assert accepted.count() + quarantine.count() + header_or_blank == lines.count()
    assert accepted.where("feature_1 is not null and isnan(feature_1)").count() >= 0
    assert quarantine.count() > 0


def _split_outside_quotes(line):
    fields, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def _number(text):
    import re

    if text in ("", "NA"):
        return None, True
    special = {"NaN": math.nan, "Inf": math.inf, "-Inf": -math.inf}
    if text in special:
        return special[text], True
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text), True
    return None, False


def test_ingest_equals_line_by_line_parse(spark, sf001, tmp_path):
    import re

    import pandas as pd

    names = [n for n, _ in OBSERVATION_UPLOAD_LAYOUT]
    expected = {}
    table = pd.read_parquet(f"{sf001}/csv_lines.parquet")
    for name, no, line in zip(table.file_name, table.line_no, table.line):
        line = line[:-1] if line.endswith("\r") else line
        if line in ("", HEADER):
            continue
        f = _split_outside_quotes(line)
        if len(f) != 20:
            continue
        row, ok = {}, True
        if f[0] in ("", "NA"):
            row["obs_id"] = None
        elif re.fullmatch(r"[+-]?[0-9]+", f[0]) and -2 ** 63 <= int(f[0]) < 2 ** 63:
            row["obs_id"] = int(f[0])
        else:
            ok = False
        row["site"], row["note"] = f[1] or None, f[19] or None
        if f[2] in ("", "NA"):
            row["recorded_at"] = None
        else:
            try:
                assert re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", f[2])
                row["recorded_at"] = datetime.datetime.strptime(f[2], "%Y-%m-%d %H:%M:%S")
            except (AssertionError, ValueError):
                ok = False
        for i, c in enumerate(names[3:19]):
            row[c], good = _number(f[3 + i])
            ok = ok and good
        if ok:
            expected[(name, int(no))] = row
    got = {(r.file_name, r.line_no): r.asDict() for r in uploads.csv_ingest(spark, sf001, str(tmp_path / "o")).collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        for c, v in row.items():
            g = got[key][c]
            assert g == v or (isinstance(v, float) and math.isnan(v) and math.isnan(g)), (key, c, v, g)
