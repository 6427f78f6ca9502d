import json

import pytest

from tests.support.faults import FailingWarehouse, SimulatedCrash
from tests.support.rows import write_files
from tests.support.spark import collect_rows
from tillstar.plans.loads.intake import PUBLISHED_FILES
from tillstar.plans.loads.publishing import publish_exports
from tillstar.sources.messages import FolderLog
from tillstar.streaming.receiving import topic_publish_resume


def test_records_are_published_as_json_keyed_by_file_header(tmp_path, target):
    contents = {
        "b.csv": 'x,y\n"",\nshort\n1,2,surplus\n',
        "Z.csv": "x,y,x\n1,Ёж,3\n4,5",
        "c.csv": "x",
        "d.csv": "",
    }
    log = FolderLog.inside(target)
    assert publish_exports(write_files(tmp_path / "in", contents), log, target) == 5

    published = collect_rows(log.read(), "msg_offset", "payload")
    assert [(offset, json.loads(payload)) for offset, payload in published] == [
        (1, {"x": "3", "y": "Ёж"}),
        (2, {"x": None, "y": "5"}),
        (3, {"x": "", "y": ""}),
        (4, {"x": "short", "y": None}),
        (5, {"x": "1", "y": "2"}),
    ]
    assert "Ёж" in published[0][1]
    counts = collect_rows(target.read(PUBLISHED_FILES), "file_name", "record_count")
    assert counts == [("Z.csv", 2), ("b.csv", 3), ("c.csv", 0), ("d.csv", 0)]


def test_publish_retry_does_not_resend_published_messages(tmp_path, target):
    folder = write_files(tmp_path / "in", {"a.csv": "x\n1\n", "b.csv": "x\n2\n"})
    log = FolderLog.inside(target)
    with pytest.raises(SimulatedCrash):
        publish_exports(folder, log, FailingWarehouse(target, PUBLISHED_FILES))
    publish_exports(folder, log, target)
    assert collect_rows(log.read(), "msg_offset", "payload") == [
        (1, '{"x":"1"}'),
        (2, '{"x":"2"}'),
    ]
    assert publish_exports(folder, log, target) == 0


def test_topic_resends_are_deduplicated_and_source_duplicates_are_preserved(
    spark, tmp_path, target
):
    contents = {"a.csv": "id\n1\n1\n", "b.csv": "id\n1\n2\n", "c.CSV": "id\n3\n"}
    folder = write_files(tmp_path / "in", contents)
    for _ in range(2):
        deduplicated_df = topic_publish_resume(spark, folder, target.folder)
        assert collect_rows(
            deduplicated_df, "message_no", "file_name", "topic_offset", "id"
        ) == [
            (1, "a.csv", 0, "1"),
            (2, "a.csv", 1, "1"),
            (3, "b.csv", 4, "1"),
            (4, "b.csv", 5, "2"),
        ]
