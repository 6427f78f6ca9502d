import json

import pytest

from tests.support.rows import HEADER, add_rows, make_csv_export, make_sale, write_files
from tests.support.spark import collect_rows, collect_values
from tillstar.cli import Places, main
from tillstar.jobs import JOBS
from tillstar.model.record import TEXT
from tillstar.model.star import STAGING
from tillstar.model.table import Table
from tillstar.sources.database import DatabaseWarehouse
from tillstar.streaming.sinks import OUTCOMES


@pytest.fixture
def tillstar(spark, capsys):
    """Run a CLI command, assert that it succeeds and return its stdout."""

    def run(*arguments):
        assert main(list(map(str, arguments))) == 0
        return capsys.readouterr().out

    return run


@pytest.fixture
def exports(tmp_path):
    content = make_csv_export(make_sale(), make_sale(record_id="2", item_id=""))
    return write_files(tmp_path / "in", {"a.csv": content})


def test_batch_pipeline_builds_catalog_marts_from_exports(
    tillstar, spark, exports, target
):
    tillstar("stage", exports, target.folder)
    tillstar("load", target.folder, target.folder)
    tillstar("copy", target.folder, "catalog:cli_shop")
    assert "all keys hold" in tillstar("audit", "catalog:cli_shop")
    tillstar("marts", "catalog:cli_shop", "catalog:cli_shop")
    assert collect_rows(spark.table("cli_shop.yearly_sales_analysis")) == [
        (2024, 18.0, 4)
    ]
    query = (
        "SELECT sum(total_amount) FROM fact_transactions JOIN ref_item USING (item_id)"
    )
    assert "|9.00 " in tillstar("sql", target.folder, query)


def test_stream_consumes_exports_published_to_log(tillstar, exports, target, tmp_path):
    log = tmp_path / "log"
    assert "2 messages sent" in tillstar("publish", exports, log, target.folder)
    assert '{"id":"1",' in tillstar("peek", log)
    tillstar(
        "stream", log, target.folder, tmp_path / "checkpoint", "--keep", "outcomes"
    )
    assert collect_values(target.read(OUTCOMES), "outcome") == ["missing_key", "ok"]


def test_stages_external_table(tillstar, source, target):
    add_rows(
        source,
        Table("flat", dict.fromkeys(HEADER, TEXT)),
        [{"supplier_country": "Ashland"}],
    )
    tillstar("stage-table", source.folder, "flat", target.folder)
    assert collect_values(target.read(STAGING), "vendor_country") == ["Ashland"]


def test_lists_jobs_and_saves_job_output(tillstar, spark, sample, tmp_path):
    assert set(JOBS) <= set(tillstar("jobs").split())
    tillstar("run", "top_five_item_names", sample, "--output", tmp_path / "names")
    assert spark.read.parquet(str(tmp_path / "names")).count() == 5


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["stage", "{folder}", "{folder}"], "no CSV files in"),
        (["marts", "{folder}", "{folder}"], "table fact_transactions does not exist"),
        (["load", "{folder}", "{folder}", "--abort"], "--strict"),
        (["run", "top_nine", "{folder}"], "there is no job top_nine"),
        (
            ["run", "star_row_counts", "{folder}", "--target", "{folder}"],
            "takes no --target",
        ),
        (
            ["run", "csv_to_stream_star_run", "{folder}", "--target", "catalog:x"],
            "needs a folder",
        ),
        (["peek", "kafka://broker.example:9092"], "names no topic"),
    ],
)
def test_user_errors_print_message_and_exit_with_status_1(
    spark, tmp_path, capsys, arguments, complaint
):
    assert main([argument.format(folder=tmp_path) for argument in arguments]) == 1
    assert complaint in capsys.readouterr().err


def test_conf_option_sets_spark_config(tillstar, tmp_path):
    assert "|a=b " in tillstar(
        "--conf", "shop.note=a=b", "sql", tmp_path, "SET shop.note"
    )


def test_reads_connection_options_from_file(spark, tmp_path):
    topic = "kafka://broker.example:9092/sales"
    (tmp_path / "options.json").write_text(
        json.dumps({topic: {"maxOffsetsPerTrigger": "9"}})
    )
    context = Places({}, tmp_path / "options.json")
    assert context.log(topic).reader_options()["maxOffsetsPerTrigger"] == "9"
    assert isinstance(context.warehouse("jdbc:derby:memory:unused"), DatabaseWarehouse)
