"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet``
and returns a DataFrame. The tables are ``id_pairs`` (observations),
``pair_uploads`` (raw uploaded lines), ``known_ids`` (stored dictionary),
``run_settings`` (stored run parameters) and ``live_pairs`` (sightings with
their arrival). Tables and state that a job stores have a fixed place for its
input files (see ``store.job_dir``): another call, in the same session or a
later one, replaces the tables or goes on from the state.

The standard run resolves the observations with the window ending
2025-07-01, 720 days long, outlier threshold 3.0 and matching on value alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idstitch.operators import components as cc
from idstitch.operators import encode, graph, outliers, prepare
from idstitch.plans import feed, identities, people, pipeline, profiles, quality, relations, reports, runs
from idstitch.sources import known_ids as known
from idstitch.sources import store, uploads
from idstitch.streaming import pairs as streams
from idstitch.sources.pairs import (
    LABELLED_PAIR_SCHEMA, LIVE_PAIR_SCHEMA, PAIR_COLUMNS, UPLOAD_LINE_SCHEMA, load_table, materialize, normalize_pairs,
    type_pair_lines,
)

STANDARD = dict(as_of="2025-07-01", window_days=720, z_threshold=3.0, match_on="value")
BY_TYPE = dict(STANDARD, match_on="value_type")


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "id_pairs")


def _windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.filter_lookback(_pairs(spark, tables_dir), STANDARD["window_days"], STANDARD["as_of"])


def _standard_run(spark: SparkSession, tables_dir: str, **overrides) -> pipeline.Resolution:
    params = dict(STANDARD, first_sightings=False) | overrides
    return pipeline.run_resolution(_pairs(spark, tables_dir), **params)


def _standard_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _windowed(spark, tables_dir).select(*PAIR_COLUMNS)
    d = encode.build_dictionary(w)
    return encode.distinct_edges(w, d, STANDARD["match_on"])


def _standard_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _standard_edges(spark, tables_dir).select("src", "dst").transform(store.as_files)
    degrees = outliers.edge_degrees(e).transform(store.as_files)
    scored = outliers.flag_outliers(outliers.score_edges(degrees), STANDARD["z_threshold"])
    return encode.with_fingerprint(cc.seed_groups(scored))


# --- sources and preparation -------------------------------------------------


def read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded pair lines as typed observations, every line kept."""
    return type_pair_lines(load_table(spark, tables_dir, "pair_uploads"))


def normalized_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations in the fixed six-column pair schema."""
    return normalize_pairs(_pairs(spark, tables_dir))


def filter_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of the standard window, all columns."""
    return _windowed(spark, tables_dir)


def materialize_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the standardised pairs as a stored table and read it back."""
    pairs = _pairs(spark, tables_dir)
    return materialize(normalize_pairs(pairs), store.job_dir(spark, "pairs-table", tables_dir))


def stack_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.stack_identifiers(_pairs(spark, tables_dir))


def first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.first_seen(encode.stack_identifiers(_windowed(spark, tables_dir)))


def build_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.build_dictionary(_windowed(spark, tables_dir))


def encode_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _windowed(spark, tables_dir)
    return encode.encode_pairs(w, encode.build_dictionary(w), STANDARD["match_on"])


def dedupe_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _standard_edges(spark, tables_dir)


def fingerprint_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.fingerprint_edges(_standard_edges(spark, tables_dir))


# --- degree and outliers -----------------------------------------------------


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.node_degrees(_standard_edges(spark, tables_dir))


def edge_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.edge_degrees(_standard_edges(spark, tables_dir)).select("src", "dst", "edge_degree")


def degree_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.degree_stats(outliers.edge_degrees(_standard_edges(spark, tables_dir)))


def score_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = outliers.edge_degrees(_standard_edges(spark, tables_dir)).select("src", "dst", "edge_degree")
    return outliers.score_edges(e)


def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = outliers.edge_degrees(_standard_edges(spark, tables_dir)).select("src", "dst", "edge_degree")
    return outliers.flag_outliers(outliers.score_edges(e), STANDARD["z_threshold"])


# --- group resolution --------------------------------------------------------


def seed_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _standard_seeded(spark, tables_dir).select("src", "dst", "anomaly", "group_id")


def mirror_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    seeded = _standard_seeded(spark, tables_dir)
    return cc.mirror_edges(
        seeded.select("src", "dst", "edge_id", "group_id", "edge_degree", "z_score", "anomaly")
    )


def propagate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round of the pipeline's label rule over the mirrored arcs."""
    return cc.propagate_labels(mirror_edges(spark, tables_dir), rounds=1)


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.connected_components(_standard_seeded(spark, tables_dir))


def resolved_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _standard_run(spark, tables_dir).groups


def resolve_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole standard run; returns its ``(group_id, value, type)`` table.

    Replaces the run's stored tables (see ``pipeline.write_resolution``).
    """
    pairs = _pairs(spark, tables_dir)
    return pipeline.write_resolution(pairs, store.job_dir(spark, "resolution", tables_dir), **STANDARD)


def resolve_identities_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``resolve_identities``, with identifiers matched on value and type."""
    pairs = _pairs(spark, tables_dir)
    return pipeline.write_resolution(pairs, store.job_dir(spark, "resolution-by-type", tables_dir), **BY_TYPE)


def build_project_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the pairs and the standard run's tables under fixed catalog names."""
    run_dir = store.job_dir(spark, "relations", tables_dir)
    return relations.build_relations(spark, f"{tables_dir.rstrip('/')}/id_pairs.parquet", run_dir, **STANDARD)


def resolve_identities_no_flagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = _standard_run(spark, tables_dir, z_threshold=None)
    return res.lookup.select("group_id", "value", "type")


def _people(spark: SparkSession, tables_dir: str) -> people.People:
    return people.find_people(_pairs(spark, tables_dir), as_of=STANDARD["as_of"], window_days=STANDARD["window_days"])


def resolve_identities_without_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with hubs taken out in rounds, however large they are.

    Replaces the stored tables ``groups`` and ``removed_edges``.
    """
    return people.write_people(_people(spark, tables_dir), store.job_dir(spark, "people", tables_dir))


def daily_active_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People seen within a week, a month and a quarter of every day."""
    return people.active_people(_people(spark, tables_dir), dt.date(2023, 10, 10), dt.date(2025, 7, 1))


def build_person_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per person with current contacts; replaces the stored table."""
    path = store.job_dir(spark, "person-profiles", tables_dir)
    store.publish(profiles.person_profiles(_people(spark, tables_dir)), path)
    return store.read_table(spark, path)


def source_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How people move from one source system to the next."""
    return profiles.source_journeys(_people(spark, tables_dir))


def publish_identity_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unique identifier -> group lookup, replaced atomically."""
    path = store.job_dir(spark, "identity-lookup", tables_dir)
    store.publish(_standard_run(spark, tables_dir).lookup, path)
    return store.read_table(spark, path)


def edge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finished edge working table, written in full."""
    res = _standard_run(spark, tables_dir, first_sightings=True)
    path = store.job_dir(spark, "edge-working-table", tables_dir)
    store.publish(pipeline.audit_arcs(res), path)
    return store.read_table(spark, path)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.stage_counts(_standard_run(spark, tables_dir))


def convergence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.convergence_trace(mirror_edges(spark, tables_dir))


def resume_resolution_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stage- and round-resumable run of the standard resolution."""
    run_dir = f"{store.tables_root(spark)}/resumable-run"
    return runs.resumable_resolution(_pairs(spark, tables_dir), run_dir, **STANDARD)


# --- checks and quality ------------------------------------------------------


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _pairs(spark, tables_dir)
    ids = load_table(spark, tables_dir, "known_ids")
    ups = load_table(spark, tables_dir, "pair_uploads")
    checks = [
        quality.not_null_checks(pairs, "id_pairs", ["observed_at", "node_1", "node_2", "type_1", "type_2"]),
        quality.unique_check(ids, "known_ids", ["node_id"]),
        quality.unique_check(ids, "known_ids", ["value", "type"]),
        quality.not_null_checks(ids, "known_ids", ["value"]),
        quality.unique_check(ups, "pair_uploads", ["file_name", "line_no", "loaded_at"]),
        quality.unique_check(ups, "pair_uploads", ["file_name", "line_no"]),
    ]
    return quality.check_keys(checks)


def compare_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = _standard_run(spark, tables_dir)
    labelled = quality.labelled_identifiers(_windowed(spark, tables_dir))
    return quality.compare_groups(labelled, res.lookup)


def pairwise_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = _standard_run(spark, tables_dir)
    labelled = quality.labelled_identifiers(_windowed(spark, tables_dir))
    return quality.pairwise_label_agreement(labelled, res.lookup)


def weakest_merging_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where groups join people labelled as different: the least-sighted link that each join hangs on."""
    windowed = _windowed(spark, tables_dir)
    labelled = quality.labelled_identifiers(windowed)
    return quality.weakest_merging_links(labelled, _standard_run(spark, tables_dir), windowed)


def tune_z_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.tune_z_threshold(
        _pairs(spark, tables_dir), as_of=STANDARD["as_of"], window_days=STANDARD["window_days"],
        match_on=STANDARD["match_on"],
    )


# --- several runs ------------------------------------------------------------


def resolve_all_run_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs, settings = _pairs(spark, tables_dir), load_table(spark, tables_dir, "run_settings")
    return runs.resolve_all_run_settings(pairs, settings, store.job_dir(spark, "run-groups", tables_dir))


def run_settings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_settings_summary(_pairs(spark, tables_dir), load_table(spark, tables_dir, "run_settings"))


def group_stability_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups that depend on one source system."""
    return runs.group_stability_by_source(_pairs(spark, tables_dir), **STANDARD)


def outlier_threshold_sweep_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group figures of the live feed under each outlier threshold."""
    return runs.threshold_sweep(
        load_table(spark, tables_dir, "live_pairs"), as_of=STANDARD["as_of"], window_days=STANDARD["window_days"],
        match_on=STANDARD["match_on"],
    )


def group_membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    old = _standard_run(spark, tables_dir, as_of="2025-01-01").members
    new = _standard_run(spark, tables_dir).members
    return reports.membership_changes(old, new)


def value_match_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _standard_run(spark, tables_dir).members
    b = _standard_run(spark, tables_dir, match_on="value_type").members
    return reports.value_match_merges(a, b)


# --- group reports -----------------------------------------------------------


def group_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.group_size_distribution(_standard_run(spark, tables_dir).lookup)


def largest_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.largest_groups(_standard_run(spark, tables_dir).lookup)


def group_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.group_type_mix(_standard_run(spark, tables_dir).lookup)


def multi_customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.multi_customer_groups(_standard_run(spark, tables_dir).lookup)


def outlier_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.outlier_identifiers(_standard_run(spark, tables_dir))


def source_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.source_contribution(_standard_run(spark, tables_dir, first_sightings=True))


def group_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.group_time_span(_standard_run(spark, tables_dir))


def outlier_merge_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.outlier_merge_impact(_standard_run(spark, tables_dir))


def monthly_people_reached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct identifiers and people per month and source."""
    res = _standard_run(spark, tables_dir)
    return identities.monthly_people_reached(res.windowed, res.members)


def approx_edge_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = outliers.edge_degrees(_standard_edges(spark, tables_dir))
    q = reports.approx_quantiles(e, "edge_degree", [0.5, 0.9, 0.99, 0.999, 1.0])
    return q.select(F.col("q").cast("double"), F.col("v").cast("long").alias("edge_degree"))


def approx_group_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    sizes = reports.group_sizes(_standard_run(spark, tables_dir).lookup)
    q = reports.approx_quantiles(sizes, "group_size", [0.5, 0.9, 0.99, 1.0])
    n = sizes.agg(F.count(F.lit(1)).cast("long").alias("n_groups"))
    return q.crossJoin(n).select(F.col("q").cast("double"), F.col("v").cast("long").alias("group_size"), "n_groups")


def hops_from_group_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.hops_from_anchor(_standard_run(spark, tables_dir))


def bridge_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = _standard_run(spark, tables_dir)
    return graph.bridge_links(res, _windowed(spark, tables_dir))


# --- feed profiling ----------------------------------------------------------


def top_hub_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.top_hub_identifiers(_pairs(spark, tables_dir))


def identifier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.identifier_history(_pairs(spark, tables_dir))


def daily_pair_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.daily_pair_volume(_pairs(spark, tables_dir))


def approx_distinct_identifiers_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.approx_distinct_by_type(_pairs(spark, tables_dir))


def approx_top_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.top_identifiers(_pairs(spark, tables_dir))


def identifier_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.identifier_format_profile(_pairs(spark, tables_dir))


def normalization_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.normalization_collisions(_pairs(spark, tables_dir))


def cross_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.cross_type_values(_pairs(spark, tables_dir))


def type_pair_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.type_pair_matrix(_pairs(spark, tables_dir))


def exact_duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.exact_duplicate_observations(_pairs(spark, tables_dir))


def reversed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.reversed_pairs(_pairs(spark, tables_dir))


def self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.self_loops(_pairs(spark, tables_dir))


def daily_new_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    fs = first_seen(spark, tables_dir)
    return fs.groupBy(F.to_date("first_seen").alias("day"), "type").agg(
        F.count(F.lit(1)).cast("long").alias("n_new")
    )


# --- stored dictionary -------------------------------------------------------


def new_identifiers_vs_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return known.new_identifiers(first_seen(spark, tables_dir), load_table(spark, tables_dir, "known_ids"))


def stale_known_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    seen = encode.stack_identifiers(_windowed(spark, tables_dir)).select("value", "type").distinct()
    return known.stale_identifiers(load_table(spark, tables_dir, "known_ids"), seen)


def upsert_known_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the window's identifiers into the dictionary of the last call, at first into ``known_ids``."""
    path = store.job_dir(spark, "known-ids", tables_dir)
    stored = store.current_version(spark, path) is not None
    ids = store.read_table(spark, path) if stored else load_table(spark, tables_dir, "known_ids")
    return known.upsert_known_ids(ids, first_seen(spark, tables_dir), path)


def assign_stable_identity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A number for every identity that lasts from run to run.

    The numbers given to new identifiers belong to the stored dictionary
    alone, so later observations go on with them.
    """
    ids = load_table(spark, tables_dir, "known_ids")
    lookup = _standard_run(spark, tables_dir).members
    return identities.stable_identity_ids(
        lookup, ids, first_seen(spark, tables_dir), store.job_dir(spark, "identity-numbers", tables_dir)
    )


# --- uploads -----------------------------------------------------------------


def ingest_pair_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new uploaded files; returns the lines of all files loaded so far."""
    lines = load_table(spark, tables_dir, "pair_uploads")
    return uploads.ingest_uploads(lines, store.job_dir(spark, "uploads", tables_dir)).drop("loaded_at")


def upload_merge_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many groups of the standard run each uploaded file would join together."""
    lines = uploads.first_deliveries(load_table(spark, tables_dir, "pair_uploads"))
    accepted = uploads.accepted_rows(uploads.classify_lines(lines))
    recent = prepare.filter_lookback(accepted, STANDARD["window_days"], STANDARD["as_of"])
    return identities.upload_merge_preview(recent, _standard_run(spark, tables_dir).members)


def late_upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = uploads.first_deliveries(load_table(spark, tables_dir, "pair_uploads"))
    return uploads.late_rows(uploads.accepted_rows(uploads.classify_lines(lines)))


def duplicate_upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.duplicate_files(load_table(spark, tables_dir, "pair_uploads"))


# --- streams -----------------------------------------------------------------


def _pair_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = streams.single_file_glob(f"{tables_dir.rstrip('/')}/id_pairs.parquet")
    return streams.file_stream(spark, path, LABELLED_PAIR_SCHEMA)


def _upload_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = streams.single_file_glob(f"{tables_dir.rstrip('/')}/pair_uploads.parquet")
    return streams.file_stream(spark, path, UPLOAD_LINE_SCHEMA)


def stream_pairs_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = store.job_dir(spark, "stream-pairs", tables_dir)
    streams.stream_pairs_to_store(_pair_stream(spark, tables_dir), out, f"{out}/_checkpoint")
    return streams.read_batches(spark, f"{out}/pairs", LABELLED_PAIR_SCHEMA)


def stream_identifier_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = store.job_dir(spark, "stream-first-seen", tables_dir)
    streams.stream_identifier_first_seen(_pair_stream(spark, tables_dir), out, f"{out}/_checkpoint")
    return streams.read_upserts(spark, f"{out}/summary", streams.FIRST_SEEN_SCHEMA, ["value", "type"])


def stream_hourly_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = store.job_dir(spark, "stream-hourly", tables_dir)
    streams.stream_hourly_pair_counts(_pair_stream(spark, tables_dir), out, f"{out}/_checkpoint")
    return streams.read_upserts(spark, f"{out}/hourly", streams.HOURLY_SCHEMA, ["window_start", "edge_source"])


def stream_hub_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = store.job_dir(spark, "stream-hubs", tables_dir)
    streams.stream_hub_alerts(_pair_stream(spark, tables_dir), out, f"{out}/_checkpoint")
    return streams.hub_alerts(spark, out)


def stream_upload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = store.job_dir(spark, "stream-quarantine", tables_dir)
    streams.stream_upload_quarantine(_upload_stream(spark, tables_dir), out, f"{out}/_checkpoint")
    return streams.quarantined_lines(spark, out)


def stream_incremental_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = store.job_dir(spark, "stream-groups", tables_dir)
    streams.stream_incremental_groups(_pair_stream(spark, tables_dir), out, f"{out}/_checkpoint")
    return streams.incremental_groups(spark, out)


def stream_windowed_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = store.job_dir(spark, "stream-window", tables_dir)
    streams.stream_windowed_resolution(
        _pair_stream(spark, tables_dir), out, f"{out}/_checkpoint", **STANDARD
    )
    return streams.windowed_groups(spark, out)


def stream_tag_live_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each live sighting with the groups of both ends.

    The groups are stored when the stream first starts and stay as they are,
    also after a restart.
    """
    pairs, live = _pairs(spark, tables_dir), load_table(spark, tables_dir, "live_pairs")
    out = store.job_dir(spark, "stream-tags", tables_dir)
    if store.current_version(spark, f"{out}/groups") is None:
        store.publish(identities.value_groups(_standard_run(spark, tables_dir).members), f"{out}/groups")
    path = streams.single_file_glob(f"{tables_dir.rstrip('/')}/live_pairs.parquet")
    streams.stream_tag_pairs(
        streams.file_stream(spark, path, LIVE_PAIR_SCHEMA), store.read_table(spark, f"{out}/groups"),
        out, f"{out}/_checkpoint",
    )
    return streams.tagged_pairs(spark, out)
