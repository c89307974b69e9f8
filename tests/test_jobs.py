"""Write jobs: guards, audit stamps, partition replacement, merges and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from data_folders import sf_dir
from oracle import assert_rows_equal, assert_same_rows, duck_rows, spark_rows
from thetaforge import schemas
from thetaforge.operators.merge import read_partitioned
from thetaforge.operators.versions import current_item_parameters
from thetaforge.plans import calibrations, inputs, jobs, scoring
from thetaforge.sources.tables import append_abilities, append_item_parameters, read_item_parameters


def _stamp_counts(df):
    return df.agg(
        F.count("*").alias("n"), F.count_distinct("uuid").alias("ids"),
        F.count_distinct("reg_dttm").alias("times"),
    ).first()


def test_empty_item_table_gives_empty_write(spark, scratch_dir):
    empty = os.path.join(scratch_dir, "empty_items")
    inputs.items(spark, sf_dir("sf0.01")).limit(0).write.parquet(empty)
    out = os.path.join(scratch_dir, "out")
    abilities = inputs.table_path(sf_dir("sf0.01"), inputs.ABILITIES)
    scoring.run_scoring(spark, empty, abilities, out)
    assert spark.read.schema(schemas.PROBABILITIES).parquet(out).count() == 0


def test_missing_input_raises_before_write(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(Exception):
        scoring.run_scoring(spark, os.path.join(scratch_dir, "absent"),
                            inputs.table_path(sf_dir("sf0.01"), inputs.ABILITIES), out)
    assert not os.path.exists(out)


def test_publish_twice_doubles_rows_with_fresh_ids(spark, scratch_dir):
    d = sf_dir("sf0.01")
    target = os.path.join(scratch_dir, "items")
    first = calibrations.publish_item_parameters(spark, d, target)
    second = calibrations.publish_item_parameters(spark, d, target)
    n = inputs.items(spark, d).count()
    assert first.count() == n and second.count() == n
    everything = read_item_parameters(spark, target)
    stamps = _stamp_counts(everything)
    assert stamps["n"] == 2 * n and stamps["ids"] == 2 * n and stamps["times"] == 2
    payload = ["test_id", "ques_id", "difficulty", "discrimination", "guessing"]
    assert_rows_equal(
        spark_rows(first.select(*payload)), spark_rows(inputs.items(spark, d).select(*payload))
    )


def test_publish_abilities_keeps_nulls_and_nan(spark, scratch_dir):
    d = sf_dir("odd")
    added = calibrations.publish_abilities(spark, d, os.path.join(scratch_dir, "abilities"))
    payload = ["stu_id", "test_id", "ability"]
    assert_rows_equal(
        spark_rows(added.select(*payload)), spark_rows(inputs.abilities(spark, d).select(*payload))
    )
    assert _stamp_counts(added)["times"] == 1


def test_latest_only_job_one_row_per_key(spark):
    d = sf_dir("sf0.01")
    out = scoring.scoring_job_latest_only(spark, d)
    stamps = _stamp_counts(out)
    assert stamps["n"] == stamps["ids"] and stamps["times"] == 1
    assert out.select("stu_id", "test_id", "ques_id").distinct().count() == stamps["n"]
    assert_same_rows(out.drop("uuid", "reg_dttm"), d, jobs.WRITE_PROBABILITIES_BY_TEST_SQL)


def test_restart_after_interruption_leaves_one_complete_run(spark, scratch_dir):
    d = sf_dir("sf0.01")
    items = inputs.table_path(d, inputs.ITEMS)
    abilities = inputs.table_path(d, inputs.ABILITIES)
    target = os.path.join(scratch_dir, "restart")
    jobs.run_restartable_scoring(spark, items, abilities, target, chunks=6, stop_after=2)
    partial = read_partitioned(spark, target, schemas.PROBABILITIES).count()
    jobs.run_restartable_scoring(spark, items, abilities, target, chunks=6, stop_after=1)
    jobs.run_restartable_scoring(spark, items, abilities, target, chunks=6)
    done = read_partitioned(spark, target, schemas.PROBABILITIES)
    keys = ["stu_id", "test_id", "ques_id", "probability"]
    assert_same_rows(done.select(*keys), d, jobs.WRITE_PROBABILITIES_BY_TEST_SQL)
    stamps = _stamp_counts(done)
    assert 0 < partial < stamps["n"] == stamps["ids"]
    before = sorted(spark_rows(done.select("uuid"))[1])
    jobs.run_restartable_scoring(spark, items, abilities, target, chunks=6)
    after = read_partitioned(spark, target, schemas.PROBABILITIES)
    assert sorted(spark_rows(after.select("uuid"))[1]) == before


def test_write_by_test_replaces_only_written_partitions(spark, scratch_dir):
    d = sf_dir("sf0.01")
    target = os.path.join(scratch_dir, "by_test")
    spark.createDataFrame(
        [("keep", 999999, "q", 0.5)], "stu_id string, test_id int, ques_id string, probability double"
    ).write.partitionBy("test_id").parquet(target)
    out = jobs.write_probabilities_by_test(spark, d, target)
    assert out.filter(F.col("test_id") == 999999).count() == 1
    assert_same_rows(out.filter(F.col("test_id") != 999999), d, jobs.WRITE_PROBABILITIES_BY_TEST_SQL)
    n = out.count()
    again = jobs.write_probabilities_by_test(spark, d, target)
    assert again.count() == n


@pytest.mark.parametrize("seed", [1, 2])
def test_item_merge_law_any_batches_any_order(spark, scratch_dir, seed):
    d = sf_dir("odd")
    stored = inputs.items(spark, d)
    target = os.path.join(scratch_dir, f"current_items_{seed}")
    batches = stored.randomSplit([1.0, 1.0, 1.0], seed=seed)
    for batch in (batches[2], batches[0], batches[1]):
        jobs.merge_current_items(spark, batch, target)
    merged = read_partitioned(spark, target, jobs.CURRENT_ITEMS_TABLE)
    assert_same_rows(merged, d, jobs.UPSERT_CURRENT_ITEM_PARAMETERS_SQL)


def test_ability_merge_law_any_batches_any_order(spark, scratch_dir):
    d = sf_dir("odd")
    target = os.path.join(scratch_dir, "current_abilities")
    batches = inputs.abilities(spark, d).randomSplit([1.0, 2.0], seed=7)
    for batch in reversed(batches):
        jobs.merge_current_abilities(spark, batch, target)
    merged = read_partitioned(spark, target, schemas.ABILITIES)
    assert_same_rows(merged, d, jobs.UPSERT_CURRENT_ABILITIES_SQL)


def test_upsert_probabilities_rerun_changes_no_probability(spark, scratch_dir):
    d = sf_dir("sf0.01")
    target = os.path.join(scratch_dir, "probabilities")
    first = jobs.upsert_probabilities(spark, d, target)
    cols = ["stu_id", "test_id", "ques_id", "probability"]
    first_rows = spark_rows(first.select(*cols))
    second = jobs.upsert_probabilities(spark, d, target)
    assert_rows_equal(spark_rows(second.select(*cols)), first_rows)
    assert_rows_equal(first_rows, duck_rows(d, jobs.WRITE_PROBABILITIES_BY_TEST_SQL))
    stamps = _stamp_counts(second)
    assert stamps["n"] == stamps["ids"] and stamps["times"] == 1


def test_incremental_merge_updates_only_changed_pairs(spark, scratch_dir):
    d = sf_dir("sf0.01")
    target = os.path.join(scratch_dir, "probabilities")
    jobs.upsert_probabilities(spark, d, target)
    before = read_partitioned(spark, target, schemas.PROBABILITIES).checkpoint()
    changed = jobs.incremental_scoring(spark, d, target=target)
    after = read_partitioned(spark, target, schemas.PROBABILITIES)
    assert after.count() == before.count()
    moved = after.join(before.select("uuid"), "uuid", "left_anti")
    key = ["stu_id", "test_id", "ques_id"]
    assert_rows_equal(spark_rows(moved.select(*key)), spark_rows(changed.select(*key)))


@pytest.mark.parametrize(
    "job,folder",
    [
        (calibrations.item_parameter_validation, "quarantined_items"),
        (calibrations.ability_validation, "quarantined_abilities"),
    ],
)
def test_failing_rows_are_written_without_a_named_target(spark, job, folder, monkeypatch, scratch_dir):
    monkeypatch.setattr(f"{job.__module__}.fresh_output", lambda _, name: os.path.join(scratch_dir, name))
    bad = job(spark, sf_dir("odd")).filter(~F.col("valid")).count()
    assert spark.read.parquet(os.path.join(scratch_dir, folder)).count() == bad > 0


def test_validation_quarantines(spark, scratch_dir):
    d = sf_dir("odd")
    items_q, abil_q = os.path.join(scratch_dir, "iq"), os.path.join(scratch_dir, "aq")
    items = calibrations.item_parameter_validation(spark, d, items_q)
    abilities = calibrations.ability_validation(spark, d, abil_q)
    assert spark.read.parquet(items_q).count() == items.filter(~F.col("valid")).count() > 0
    assert spark.read.parquet(abil_q).count() == abilities.filter(~F.col("valid")).count() > 0


def test_published_calibrations_are_read_and_win(spark, scratch_dir):
    table = os.path.join(scratch_dir, "irt_3pl.parquet")
    stored = inputs.items(spark, sf_dir("sf0.001"))
    stored.write.parquet(table)
    new = calibrations.usable_items(stored).withColumn("difficulty", F.lit(1.25))
    append_item_parameters(new, table)
    items = current_item_parameters(inputs.items(spark, scratch_dir))
    assert items.filter(F.col("difficulty") == 1.25).count() == new.count() > 0
    scored = os.path.join(scratch_dir, "probabilities")
    abilities = inputs.table_path(sf_dir("sf0.001"), inputs.ABILITIES)
    scoring.run_scoring(spark, table, abilities, scored, latest_only=True)
    assert spark.read.parquet(scored).count() > 0


def test_restart_with_other_chunks_or_new_abilities_scores_anew(spark, scratch_dir):
    items = inputs.table_path(sf_dir("sf0.001"), inputs.ITEMS)
    abilities, target = os.path.join(scratch_dir, "irt_ability"), os.path.join(scratch_dir, "restart")
    stored = inputs.abilities(spark, sf_dir("sf0.001"))
    stored.write.parquet(abilities)
    keys = ["stu_id", "test_id", "ques_id"]
    jobs.run_restartable_scoring(spark, items, abilities, target, chunks=3, stop_after=2)
    jobs.run_restartable_scoring(spark, items, abilities, target, chunks=2)
    done = read_partitioned(spark, target, schemas.PROBABILITIES)
    assert_same_rows(done.select(*keys, "probability"), sf_dir("sf0.001"), jobs.WRITE_PROBABILITIES_BY_TEST_SQL)
    before = {tuple(r[k] for k in keys): r["uuid"] for r in done.collect()}
    append_abilities(stored.withColumn("ability", F.lit(0.0)), abilities)
    jobs.run_restartable_scoring(spark, items, abilities, target, chunks=2)
    after = read_partitioned(spark, target, schemas.PROBABILITIES).collect()
    assert len(after) == len(before)
    assert all(before[tuple(r[k] for k in keys)] != r["uuid"] for r in after)
