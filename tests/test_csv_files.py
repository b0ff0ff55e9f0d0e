"""CSV files on disk, read as lines and through the jobs that take such a table."""

from flowsieve.plans import csv_exports
from flowsieve.sources.csv_exports import read_csv_files

import csv_reference

FILES = {
    "one.csv": ' Destination Port,Flow Bytes/s, Label,label\n80, 2.5 ,BENIGN,x\n443,NaN,"Scan, slow",y\n53,1_000,FLOOD\n',
    "other order.csv": "Flow Bytes/s, Destination Port, Destination Port\r\n7.5,22,23\r\n\r\n8.5,80,81\r\n",
    "long.csv": "n,text\n" + "".join(f"{i},{'x' * (i % 50)}\n" for i in range(5000)),
}


def test_files_keep_their_own_headers_and_line_numbers(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read_csv_files(spark, str(folder)).write.parquet(str(tmp_path / "flow_csv_lines.parquet"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lines = spark.read.parquet(str(tmp_path / "flow_csv_lines.parquet")).collect()
    names = {r.file_name.rsplit("/", 1)[1].replace("%20", " "): r.file_name for r in lines}
    assert sorted((r.file_name, r.line_no, r.text.rstrip("\r")) for r in lines) == sorted(
        (names[f], i, t) for f, text in FILES.items() for i, t in enumerate(text.splitlines(), 1))
    assert len({r.line_id for r in lines}) == len(lines)

    got = {tuple(r) for r in csv_exports.read_flow_csv(spark, str(tmp_path)).select("file_name", "line_no", "position", "header", "cell").collect()}
    want = {(f, n, i, h, c or None) for f, (header, rows) in csv_reference.files((r.file_name, r.line_no, r.text) for r in lines).items()
            for n, _, cells in rows if len(cells) == len(header) for i, (h, c) in enumerate(zip(header, cells))}
    assert got == want
    assert {(r.line_no, r.found) for r in csv_exports.quarantine_ragged_csv_rows(spark, str(tmp_path)).collect()} == {(4, 3)}
