"""Reading a folder of log files, and the application that bills one."""

import os

import pytest

from callrate.operators.billing import bill_call_logs
from callrate.sources import files
from callrate.sources.files import read_call_logs

# Made-up logs for the test: CRLF ends, a byte-order mark, trailing newlines, an empty file.
TEXTS = {
    1: "00:01:07,400-234-090\n00:05:01,701-080-080\n00:05:00,400-234-090\n",
    2: "00:01:07,400-234-090\r\n00:05:01,701-080-080\r\n",
    3: "﻿00:01:07,400-234-090\n",
    4: "00:10:00,999-999-999\n\n\n",
    5: "",
    6: "00:00:01,000-000-000\n00:03:00,999-999-999 é中😀 free text\n",
}


def _write_folder(root: str, name: str = "logs") -> str:
    folder = os.path.join(root, name)
    for log_id, text in TEXTS.items():
        os.makedirs(os.path.join(folder, f"log_id={log_id}"))
        with open(os.path.join(folder, f"log_id={log_id}", "log.txt"), "wb") as fh:
            fh.write(text.encode("utf-8"))
    return folder


@pytest.mark.parametrize("name", ["logs", "my logs", "50%25", "a#b", "c+d", "é"])
def test_files_round_trip_exactly(spark, scratch, name):
    logs = read_call_logs(spark, _write_folder(scratch, name))
    assert sorted((r.log_id, r.log_text) for r in logs.collect()) == sorted(TEXTS.items())
    assert logs.schema.simpleString() == "struct<log_id:bigint,log_text:string>"


def test_log_ids_can_be_file_paths(spark, scratch):
    logs = read_call_logs(spark, _write_folder(scratch), id_col=None).collect()
    assert len(logs) == len(TEXTS)
    by_folder = {int(r.log_id.split("log_id=")[1].split("/")[0]): r.log_text for r in logs}
    assert by_folder == TEXTS


@pytest.mark.parametrize("id_col", ["log_id", None])
def test_folders_are_read_a_few_files_at_a_time(spark, scratch, monkeypatch, id_col):
    """No scan may span the whole folder: the driver holds every file of a scan."""
    for part in ("part=1", "part=2"):
        _write_folder(scratch, part)
    scans = []

    def read(session, places, read=files._read_files):
        scans.append(len(places))
        return read(session, places)

    monkeypatch.setattr(files, "_read_files", read)
    logs = read_call_logs(spark, scratch, id_col, files_per_pass=5)
    assert scans == [5, 5, 2]
    assert sorted(row.log_text for row in logs.collect()) == sorted([*TEXTS.values()] * 2)
