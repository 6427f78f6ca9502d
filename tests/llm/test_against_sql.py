import pytest

from tests.llm.support import make_documents_df, make_pages_df, random_text
from tests.support import duck
from tests.support.rows import create_df
from tillstar.check_sql import build_statement
from tillstar.llm.jobs import benchmark_contamination, page_archive


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_corpus")
    item = random_text(0, 30)
    texts = [
        None,
        "",
        item.upper(),
        f"{item[:70]} é {item[40:]}",
        "so, short ITEM!",
        "a " * 40,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, item), (9, texts[4])]
    items = [
        (10, item),
        (9, item[20:]),
        (3, "short item"),
        (3, "a " * 12),
        (4, None),
        (5, "?"),
    ]
    tables = {
        "documents": make_documents_df(spark, rows),
        "pages": make_pages_df(
            spark, [(page_id, None, html) for page_id, html in rows]
        ),
        "benchmark": create_df(spark, "item_id long, text string", [*items, items[0]]),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
@pytest.mark.parametrize(
    "job", [benchmark_contamination, page_archive], ids=lambda j: j.__name__
)
def test_job_matches_reference_sql(spark, request, job, corpus):
    folder = request.getfixturevalue(corpus)
    expected = duck.query(folder, build_statement(job.__name__))
    duck.assert_same_table(job(spark, folder).toArrow(), expected)
