"""Physical plans: scans prune columns and push filters, relational jobs stay
in the JVM, and heavy keys are pre-aggregated before they are shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunelens.operators.aggregates import exact_quantiles
from tunelens.plans import activity, reports
from tunelens.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    df = read_table(spark, sf001, "listens").where(F.col("play_count") > 5).select("user_id")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(play_count), GreaterThan(play_count,5)]" in text
    assert "ReadSchema: struct<user_id:string,play_count:int>" in text


def test_relational_jobs_have_no_python_evaluation(spark, sf001):
    for job in (reports.clean_listens_frame, activity.top_songs_per_user, activity.most_active_users,
                activity.listening_history_arrays, activity.listens_quality_report):
        text = plan(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_user_totals_are_combined_before_the_shuffle(spark, sf001):
    text = plan(activity.user_play_totals_frame(spark, sf001))
    assert "partial_sum" in text


def test_ties_kept_top_k_joins_a_histogram_not_a_row_window(spark, sf001):
    text = plan(activity.top_songs_per_user(spark, sf001))
    # the only window runs over the (user, play count) histogram
    assert text.count("Window ") <= 1
    assert "partial_count" in text


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_ties_broken_top_k_limits_rows_before_the_shuffle(spark, sf001):
    text = executed(activity.top_songs_per_user_no_ties(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_cleaning_broadcasts_the_short_report_lists(spark, sf001):
    text = executed(reports.clean_listens_frame(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
    assert "SortMergeJoin" not in text


def _listens_scans(text: str) -> int:
    return sum(1 for line in text.split("\n") if "Scan parquet" in line and "listens.parquet" in line
               or ("FileScan parquet" in line and "listens.parquet" in line))


def test_quality_report_and_audit_scan_listens_once(spark, sf001):
    assert _listens_scans(executed(activity.listens_quality_report(spark, sf001))) == 1
    assert _listens_scans(executed(reports.cleaning_audit(spark, sf001))) == 1


def _single_partition_children(text: str) -> list[str]:
    """The operator directly below each single-partition exchange."""
    lines = text.split("\n")
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = line.index("Exchange")
            for below in lines[i + 1:]:
                stripped = below.lstrip(" :+-")
                if not stripped:
                    continue
                if len(below) - len(stripped) > depth:
                    out.append(stripped)
                    break
    return out


def test_no_job_gathers_row_level_data_into_one_partition(spark, sf001):
    seen = 0
    for job in (activity.activity_quartiles, activity.most_active_users, activity.listens_quality_report,
                activity.play_count_buckets, activity.top_songs_per_user, reports.cleaning_audit,
                lambda spark, d: activity.user_song_index_frame(activity.prune_inactive(spark, d)),
                activity.weighted_random_split):
        children = _single_partition_children(executed(job(spark, sf001)))
        seen += len(children)
        for child in children:
            assert child.startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate")), (job, child)
    assert seen > 0


def test_report_summary_scans_listens_once(spark, sf001):
    assert _listens_scans(executed(reports.mismatch_report_summary(spark, sf001))) == 1


def test_activity_histograms_scan_listens_once(spark, sf001):
    assert _listens_scans(executed(activity.activity_histograms(spark, sf001))) == 1


def test_singleton_flags_read_the_written_pruned_table(spark, sf001):
    activity.prune_inactive(spark, sf001)
    assert _listens_scans(executed(activity.singleton_flags(spark, sf001))) == 0


def test_exact_quantiles_order_values_within_partitions(spark):
    values = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"))
    found = exact_quantiles(values, "v", {"low": (1, 4), "high": (9, 10)})
    assert tuple(found.head()) == (249, 899)
    for child in _single_partition_children(executed(found)):
        assert child.startswith("HashAggregate")


def test_long_report_lists_do_not_sort_the_listens(spark):
    from tunelens.operators.joins import exclude_keys

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(5000).selectExpr("id % 700 AS song_id", "id")
        kept = exclude_keys(rows, spark.range(0, 700, 2).selectExpr("id AS song_id"), on="song_id")
        assert {r["song_id"] % 2 for r in kept.collect()} == {1}
        final = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "ShuffledHashJoin" in final and "SortMergeJoin" not in final
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_pruning_reads_the_report_for_the_songs_only(spark, sf001):
    from tunelens.plans import activity

    pruned = activity.pruned_listens_frame(spark, sf001)
    assert "mismatch_lines" not in pruned._jdf.queryExecution().toString()
    clean = activity.clean_listens_frame(spark, sf001)
    assert pruned.count() > 0 and pruned.exceptAll(clean).isEmpty()
