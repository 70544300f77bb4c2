"""History jobs, the merged current table, the stream and report publishing."""

from __future__ import annotations

import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plain import TRACKED, as_id, as_list, canonical, clean
from rostra.plans import diffs, history, report
from rostra.sources import storage, tables
from rostra.streaming import snapshot_stream


def test_changelog_is_the_union_of_consecutive_diffs(spark, sf001, out_dir):
    log = history.history_changelog(spark, sf001, out_dir)
    for v in [2, 9, 12]:
        one = diffs.diff_rows(spark, sf001, v - 1, v).select("id", "change_type", "changes")
        at_v = log.where(F.col("export_id") == v).select("id", "change_type", "changes")
        assert at_v.exceptAll(one).count() == 0 and one.exceptAll(at_v).count() == 0


def _exports(spark, folder, exports: dict[int, str], renamed: str = "B") -> str:
    """Made-up exports of the records 1 and 2; each text is record 1's organization."""
    rows = [(e, n, str(n), org if n == 1 else "Z") for e, org in exports.items() for n in (1, 2)]
    blank = [c for c in TRACKED if c != "org_name"]
    table = spark.createDataFrame(rows, "export_id bigint, line_no bigint, id string, org_name string")
    table.select("*", *[F.lit(None).cast("string").alias(c) for c in blank]).write.parquet(f"{folder}/export_rows.parquet")
    return str(folder)


def test_rerunning_an_export_without_changes_leaves_no_old_rows(spark, out_dir, tmp_path):
    changed = _exports(spark, tmp_path / "a", {1: "A", 2: "B", 3: "B"})
    same = _exports(spark, tmp_path / "b", {1: "A", 2: "A", 3: "B"})
    assert [r.export_id for r in history.history_changelog(spark, changed, out_dir).collect()] == [2]
    assert history.history_changelog(spark, same, out_dir, exports=[2]).count() == 0
    assert [r.kind for r in history.warning_history(spark, changed, out_dir).collect()] == ["collision"]
    assert [r.export_id for r in history.warning_history(spark, same, out_dir).collect()] == [3]


def test_one_export_is_only_a_baseline(spark, out_dir, tmp_path):
    one = _exports(spark, tmp_path / "one", {1: "A"})
    assert history.history_changelog(spark, one, out_dir).collect() == []
    assert history.warning_history(spark, one, out_dir).collect() == []


def test_lifecycle_counts_agree_with_changelog(spark, sf001, out_dir):
    life = history.record_lifecycle(spark, sf001)
    log = history.history_changelog(spark, sf001, out_dir)
    assert life.agg(F.sum("n_changed")).first()[0] == log.where("change_type = 'changed'").count()
    assert life.agg(F.sum("n_removed")).first()[0] == log.where("change_type = 'removed'").count()
    by_div = history.changes_by_division(spark, sf001).agg(F.sum("n_new")).first()[0]
    assert by_div == log.where("change_type = 'new'").count()


def _plain_merge(rows, uploads):
    """Merge uploads one by one in landing order; every upload brings its own values."""
    by_export = {}
    for r in rows:
        i = as_id(r["id"])
        if i is not None:
            by_export.setdefault(r["export_id"], {})[i] = r
    state = {}
    for u in sorted(uploads, key=lambda u: (u["landed_at"], u["upload_id"])):
        snap = by_export.get(u["export_id"], {})
        for i in list(state):
            if i not in snap:
                del state[i]
        for i, r in snap.items():
            known = i in state and all(canonical(state[i][0][c]) == canonical(r[c]) for c in TRACKED)
            state[i] = (r, state[i][1] if known else u["upload_id"])
    return state


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_merge_equals_upload_by_upload(spark, data_root, tables):
    path = str(data_root / tables)
    rows = pq.read_table(f"{path}/export_rows.parquet").to_pylist()
    ups = pq.read_table(f"{path}/uploads.parquet").to_pylist()
    want = {
        i: (as_list(r["org_name"]), as_list(r["status"]), clean(r["division"]), clean(r["contact"]), u)
        for i, (r, u) in _plain_merge(rows, ups).items()
    }
    got = {
        r.id: (r.orgs, r.statuses, r.division, r.contact, r.last_changed_upload_id)
        for r in history.latest_snapshot_merge(spark, path).collect()
    }
    assert got == want


def test_changelog_entries(spark, sf001, out_dir):
    entries = {r.upload_id: r for r in history.changelog_entry(spark, sf001, out_dir).collect()}
    assert 1001 not in entries  # the first upload has no baseline
    for r in entries.values():
        assert r.title.startswith("Data update ") and r.labels[0] == "data-update"
        assert ("needs-review" in r.labels) == r.title.endswith("!")
    stamps = {r.upload_id: r for r in history.run_stamp(spark, sf001).collect()}
    assert all(len(s.short_revision) == 7 for s in stamps.values())


def _split_uploads(spark, tables_dir: str) -> str:
    """One Parquet file per upload, as uploads would land one by one."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ups = spark.read.parquet(f"{tables_dir}/uploads.parquet").orderBy("landed_at").collect()
    for n, u in enumerate(ups):
        spark.createDataFrame([u], spark.read.parquet(f"{tables_dir}/uploads.parquet").schema).coalesce(1).write.parquet(
            f"{landing}/part={n:03d}"
        )
    return landing


def _summary_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_matches_batch_for_any_batching_and_restart(spark, sf001):
    landing = _split_uploads(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/export_rows.parquet")
    whole = snapshot_stream.run_stream(spark, f"{landing}/*", rows, tempfile.mkdtemp(prefix="run-", dir="/tmp"), 20)
    one_by_one = snapshot_stream.run_stream(spark, f"{landing}/*", rows, tempfile.mkdtemp(prefix="run-", dir="/tmp"), 1)
    assert _summary_rows(whole) == _summary_rows(one_by_one)
    # A restart: the first half lands, the stream stops, the rest lands.
    half = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = sorted(p for p in __import__("os").listdir(landing))
    for p in parts[:6]:
        shutil.copytree(f"{landing}/{p}", f"{half}/{p}")
    snapshot_stream.run_stream(spark, f"{half}/*", rows, out, 2)
    for p in parts[6:]:
        shutil.copytree(f"{landing}/{p}", f"{half}/{p}")
    restarted = snapshot_stream.run_stream(spark, f"{half}/*", rows, out, 2)
    assert _summary_rows(restarted) == _summary_rows(whole)
    # The counts are those of the batch changelog entries.
    entries = {r.upload_id: (r.n_new, r.n_removed, r.n_updated) for r in history.changelog_entry(spark, sf001).collect()}
    for r in whole.collect():
        if r.upload_id in entries:
            assert (r.n_new, r.n_removed, r.n_changed) == entries[r.upload_id]


def test_report_manifest_and_missing_taxonomy(spark, sf001, out_dir):
    m = {r.dataset: (r.status, r.n_rows) for r in report.report_publish(spark, sf001, out_dir).collect()}
    assert all(status == "ok" for status, _ in m.values()) and len(m) == 13
    bare = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    m2 = {r.dataset: r.status for r in report.report_publish(spark, sf001, taxonomy_dir=bare).collect()}
    assert m2["adjacency"] == "ok"
    assert m2["coverage"] == "skipped" and m2["tripartite_nodes"] == "skipped" and m2["top_orgs"] == "ok"


def test_merging_in_steps_or_again_changes_nothing(spark, data_root, out_dir):
    path = str(data_root / "sf0.001")
    rows, ups = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("export_rows", "uploads"))
    whole = sorted(map(tuple, history.latest_snapshot_merge(spark, path).collect()))
    for first in (3, 7, 13, 13):
        landed = ups.orderBy("landed_at", "upload_id").limit(first)
        got = history.merge_uploads(spark, rows, landed, out_dir)
    assert sorted(map(tuple, got.collect())) == whole


def test_an_upload_listed_late_is_merged_in_its_place(spark, data_root, out_dir):
    path = str(data_root / "sf0.001")
    rows, ups = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("export_rows", "uploads"))
    order = [r.upload_id for r in ups.orderBy("landed_at", "upload_id").limit(5).collect()]
    for known in ([1, 2, 3], [1, 2, 3, 5], [1, 2, 3, 4, 5]):
        got = history.merge_uploads(spark, rows, ups.where(F.col("upload_id").isin([order[n - 1] for n in known])), out_dir)
    whole = history.merge_uploads(spark, rows, ups.where(F.col("upload_id").isin(order)), f"{out_dir}/whole")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def test_stream_does_not_depend_on_arrival_order(spark, sf001):
    landing, rows = _split_uploads(spark, sf001), spark.read.parquet(f"{sf001}/export_rows.parquet")
    results = []
    for order in ([[0, 1, 2, 3]], [[0], [1], [3], [2]]):
        seen, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
        for batch in order:
            for n in batch:
                shutil.copytree(f"{landing}/part={n:03d}", f"{seen}/part={n:03d}")
            summary = snapshot_stream.run_stream(spark, f"{seen}/*", rows, out, 20)
        changes = spark.read.parquet(f"{out}/changes").where("change_type is not null")
        results.append((_summary_rows(summary), sorted(map(str, changes.select("upload_id", "id", "change_type").collect()))))
    assert results[0] == results[1]


def test_collision_blocks_publishing_but_not_the_diff(spark, sf001, out_dir, tmp_path):
    folder = _exports(spark, tmp_path / "x", {1: "A", 2: "B", 3: "B"})  # made up: record 1 is renamed at export 2
    full = spark.read.parquet(f"{sf001}/export_rows.parquet")
    have = spark.read.parquet(f"{folder}/export_rows.parquet")
    missing = [F.lit(None).cast(t).alias(c) for c, t in full.dtypes if c not in have.columns]
    have.select("*", *missing).write.parquet(f"{folder}/t/export_rows.parquet")
    ups = spark.read.parquet(f"{sf001}/uploads.parquet").where("export_id <= 3").dropDuplicates(["export_id"])
    ups.withColumn("upload_id", F.col("export_id")).withColumn(
        "landed_at", F.timestamp_seconds(F.col("export_id"))
    ).write.parquet(f"{folder}/t/uploads.parquet")
    spark.read.parquet(f"{sf001}/taxonomy_rows.parquet").write.parquet(f"{folder}/t/taxonomy_rows.parquet")
    for _ in range(2):
        got = report.gated_publish(spark, f"{folder}/t", out_dir).orderBy("upload_id").collect()
        assert [(r.published, r.n_collisions, r.live_upload_id) for r in got] == [(True, 0, 1), (False, 1, 1), (True, 0, 3)]
    assert spark.read.parquet(f"{out_dir}/diffs").where("is_collision").count() == 1
    run = diffs.run_diff(spark, have, 1, 2, f"{out_dir}/one")
    with pytest.raises(diffs.PublishBlocked):
        run.enforce_gate()
    assert spark.read.parquet(f"{out_dir}/one/gate").first().blocked


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_path_spelling_never_hides_a_table(spark, sf001, prefix, tmp_path):
    out = f"{prefix}{tmp_path}/diff"
    run = diffs.run_diff(spark, spark.read.parquet(f"{sf001}/export_rows.parquet"), 11, 12, out)
    assert diffs.diff_document.read_document(spark, f"{out}/document").count() == run.diff.count() + run.warnings.count()
    assert diffs.diff_document.read_document(spark, f"{out}/nothing").count() == 0
    assert storage.if_exists(lambda: tables.taxonomy_rows(spark, f"{prefix}{sf001}")) is not None
    assert storage.if_exists(lambda: tables.taxonomy_rows(spark, f"{prefix}{tmp_path}")) is None


def test_changelog_titles_and_labels(spark):
    import datetime

    from rostra.operators import changelog

    # Made-up diff summaries for four uploads.
    summary = spark.createDataFrame(
        [
            (1, 2, 1, 1, 0, False, True),
            (2, 0, 0, 1, 1, False, True),
            (3, 0, 1, 0, 0, False, True),
            (4, 0, 0, 0, 0, True, False),
        ],
        "pair_id bigint, n_new bigint, n_removed bigint, n_updated bigint, n_collisions bigint, "
        "is_empty boolean, has_warnings boolean",
    )
    ts = datetime.datetime(2026, 4, 29, 12, 0)
    ups = spark.createDataFrame(
        [(i, 10 + i, ts, "abcdef0123456789") for i in range(1, 5)],
        "upload_id bigint, export_id bigint, landed_at timestamp, revision string",
    )
    got = {r.upload_id: (r.title, r.labels, r.short_revision) for r in changelog.entries(summary, ups).collect()}
    assert got[1] == (
        "Data update 2026-04-29 — +2 new, -1 removed, ~1 updated",
        ["data-update", "new-partnerships", "removed-partnerships", "updated-partnerships"],
        "abcdef0",
    )
    assert got[2][0].endswith("~1 updated!") and got[2][1][-1] == "needs-review"
    assert "needs-review" not in got[3][1]
    assert 4 not in got


def test_report_on_empty_inputs_gives_empty_datasets(spark, sf001, tmp_path):
    empty = tmp_path / "tables"
    for name in ["export_rows", "uploads"]:
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(str(empty / f"{name}.parquet"))
    spark.read.parquet(f"{sf001}/taxonomy_rows.parquet").write.parquet(str(empty / "taxonomy_rows.parquet"))
    m = {r.dataset: (r.status, r.n_rows) for r in report.report_publish(spark, str(empty)).collect()}
    assert all(status == "ok" for status, _ in m.values()), m
    assert m["top_orgs"] == ("ok", 0) and m["coverage"][1] > 0
