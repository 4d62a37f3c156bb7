"""Logger text files read by folder and name pattern. All files are made up for the test."""

from metqc.sources.logger_files import read_logger_files

HEADER = ['"TOA5","x"', '"TIMESTAMP","RECORD","TA"', '"TS","RN","C"', '"","","Avg"']


def test_lines_are_numbered_per_file(spark, tmp_path):
    files = {
        "ZH-A_L01_F01_20240101_000000.dat": HEADER,  # no data yet
        "ZH_B_L02_F01_20240101_001000.dat": [*HEADER, '"2024-01-01 00:00:00",1,"NAN"\r', "", "same", "same", " é "],
        "ZH-A_L01_F01_20240102_000000.dat": [f"line {k}" for k in range(30_000)],
        "notes.dat": ["free text"],
        "ZH-A_L01_F01_20240103_000000.txt": ["other extension"],
        "ZH-A_L01_F01_20240104_000000.dat": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    want = {(n, k, line) for n, lines in files.items() if n.endswith(".dat") for k, line in enumerate(lines, 1)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")  # cuts the long file into blocks
    try:
        got = read_logger_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(want) and {(r.file_name, r.line_no, r.line) for r in got} == want
    names = {r.file_name: (r.station, r.logger_table) for r in got}
    assert names["ZH_B_L02_F01_20240101_001000.dat"] == ("ZH_B", "L02_F01")
    assert names["ZH-A_L01_F01_20240101_000000.dat"] == ("ZH-A", "L01_F01")
    assert names["notes.dat"] == (None, None)


def test_last_line_without_line_feed_and_other_patterns(spark, tmp_path):
    (tmp_path / "S_L01_F01_20240101_000000.txt").write_bytes(b"one\ntwo")
    (tmp_path / "S_L01_F01_20240101_000000.dat").write_bytes(b"other\n")
    got = read_logger_files(spark, str(tmp_path), "S_*.txt").collect()
    assert sorted((r.line_no, r.line) for r in got) == [(1, "one"), (2, "two")]
