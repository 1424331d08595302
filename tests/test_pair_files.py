"""Loading CSV pair files; all records are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from idstitch.sources.pairs import load_pair_files

HEADER = "timestamp,node_1,type_1,node_2,type_2,edge_source,group\n"


def test_every_record_is_kept_with_its_file(spark, scratch):
    folder = Path(scratch, "files", "file_name=007", "loaded_at=2024-05-02 10%3A00%3A00")
    folder.mkdir(parents=True)
    folder.joinpath("a.csv").write_bytes((
        HEADER + '2024-05-01 09:00:00, 007 ,customer_id,"a,""b""\r\nc",email,web,\n'
        "2024-05-01 09:00:00,cut off\n"
        "never,null,N/A,,email,web,g1\n" + HEADER
    ).encode())
    rows = load_pair_files(spark, str(folder.parents[1])).collect()
    assert {tuple(r[:2]) for r in rows} == {("007", dt.datetime(2024, 5, 2, 10))}
    nothing = (None,) * 7
    assert [tuple(r[2:]) for r in rows] == [
        (dt.datetime(2024, 5, 1, 9), " 007 ", "customer_id", 'a,"b"\r\nc', "email", "web", None, None),
        (*nothing, "2024-05-01 09:00:00,cut off"),
        (None, "null", "N/A", None, "email", "web", "g1", None),
        (None, *HEADER.strip().split(",")[1:], None),
    ]
