from pathlib import Path

from tillstar.jobs import JOBS, STREAM_JOBS, get_doc_summary


def test_job_docs_match_docstrings():
    lines = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text().splitlines()
    for name, job in (JOBS | STREAM_JOBS).items():
        link = f"[`{name}`](../{job.__module__.replace('.', '/')}.py)"
        assert f"| {link} | {get_doc_summary(job).replace('``', '`')} |" in lines
