"""Physical plans: what is shuffled, what is read, where Python runs."""

import re
import tempfile

import pyarrow.parquet as pq
import pytest

from inkling.reports import landing, words


@pytest.fixture(scope="module")
def split_tables(data_root):
    """The sf0.01 listing stored as 16 files, as a large table would arrive in many splits."""
    src = f"{data_root}/sf0.01"
    folder = tempfile.mkdtemp(prefix="split-")
    table = pq.read_table(f"{src}/inbox_files.parquet")
    out = f"{folder}/inbox_files.parquet"
    import os

    os.makedirs(out)
    step = -(-table.num_rows // 16)
    for i in range(16):
        pq.write_table(table.slice(i * step, step), f"{out}/part-{i:02d}.parquet")
    return folder


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_shuffles_only_tokens(spark, split_tables):
    plan = plan_of(words.word_count_all_pending(spark, split_tables))
    exchanges = [line.strip() for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line and "Reused" not in line]
    assert len(exchanges) == 1 and "hashpartitioning(token" in exchanges[0]
    assert "REPARTITION" not in plan
    assert "ArrowEvalPython" in plan  # gzip objects only; other rows pass a null


def test_partial_aggregation_before_exchange(spark, split_tables):
    plan = plan_of(words.word_count_all_pending(spark, split_tables))
    assert re.search(r"partial_count", plan)


def test_path_reports_do_not_read_content(spark, data_root):
    for fn in (landing.extract_file_paths, landing.plan_archive, landing.special_objects, landing.landing_inventory):
        df = fn(spark, f"{data_root}/sf0.01")
        schemas = re.findall(r"ReadSchema: struct<[^>]*>", df._jdf.queryExecution().executedPlan().toString())
        assert schemas and all("content" not in s for s in schemas)


def test_per_file_windows_need_no_extra_shuffle(spark, split_tables):
    plan = plan_of(words.word_count_per_file(spark, split_tables))
    assert "Exchange hashpartitioning" not in plan and "HashAggregate" not in plan


def test_word_pairs_never_broadcast_the_vocabulary(spark, split_tables):
    plan = plan_of(words.word_pairs(spark, split_tables))
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan


def test_keywords_never_broadcast_the_vocabulary(spark, split_tables):
    plan = plan_of(words.tfidf_keywords(spark, split_tables))
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan


def test_document_frequency_shuffles_only_names(spark, split_tables):
    plan = plan_of(words.document_frequency(spark, split_tables))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "hashpartitioning(name" in exchanges[0]


def materialized_plans(monkeypatch, report, spark, tables):
    plans, materialize = [], words.objects.materialize

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(words.objects, "materialize", recorded)
    report(spark, tables)
    return plans


def test_stop_word_candidates_count_files_without_a_shuffle(spark, split_tables, monkeypatch):
    (plan,) = materialized_plans(monkeypatch, words.stop_word_candidates, spark, split_tables)
    assert "Exchange hashpartitioning" not in plan


def test_clusters_tokenize_texts_once(spark, split_tables, monkeypatch):
    (plan,) = materialized_plans(monkeypatch, words.cluster_files_by_words, spark, split_tables)
    assert plan.count("regexp_replace") == 1


def tasks_by_file(plan):
    return [int(tasks) for tasks in re.findall(r"hashpartitioning\(file_id#\d+L?, (\d+)\)", plan)]


@pytest.mark.parametrize("report", [words.document_frequency, words.word_count_all_pending])
def test_large_texts_are_dealt_to_more_tasks(spark, split_tables, monkeypatch, report):
    monkeypatch.setattr(words.objects, "TASK_BYTES", 20_000)
    assert max(tasks_by_file(plan_of(report(spark, split_tables)))) > 16


def test_stop_word_candidates_deal_large_texts_to_more_tasks(spark, split_tables, monkeypatch):
    monkeypatch.setattr(words.objects, "TASK_BYTES", 20_000)
    (plan,) = materialized_plans(monkeypatch, words.stop_word_candidates, spark, split_tables)
    assert max(tasks_by_file(plan)) > 16
