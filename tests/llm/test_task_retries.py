"""Tests that retrying tasks after a partial failure, such as executor loss, gives the same results."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from motionlake.llm.line_dedup import dedup_lines
from motionlake.llm.substring_dedup import remove_repeated_spans
from motionlake.llm.tables import read_table
from tests.llm import brute_force
from tests.test_task_retries import run_with_dying_tasks


def without_repeats(docs, _):
    return remove_repeated_spans(dedup_lines(docs, n_batches=2))


def test_deduplication_is_correct_after_task_retries(data_dir, sample_texts, tmp_path):
    (tmp_path / "deaths").mkdir()
    job_args = without_repeats, read_table, "documents", data_dir, tmp_path
    with ProcessPoolExecutor(max_workers=1, mp_context=get_context("spawn")) as pool:
        rows = pool.submit(run_with_dying_tasks, *job_args).result().to_pylist()
    assert any((tmp_path / "deaths").iterdir())
    line_deduped_texts = {
        doc_id: row[-1] for doc_id, row in brute_force.dedup_lines(sample_texts).items()
    }
    actual = {row.pop("doc_id"): tuple(row.values()) for row in rows}
    assert actual == brute_force.remove_repeated_spans(line_deduped_texts, 13)
