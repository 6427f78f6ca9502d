import pytest

from tillstar.sources.messages import FolderLog
from tillstar.streaming.runner import Stream


@pytest.fixture
def stream(spark, tmp_path, target) -> Stream:
    log = FolderLog(spark, str(tmp_path / "log [1]"))
    return Stream(log, target, str(tmp_path / "checkpoint"))
