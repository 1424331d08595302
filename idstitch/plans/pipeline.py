"""The resolution job: observations in, identity groups out.

Step order (it matters, see the operator modules):

  window -> dictionary -> encoded, de-duplicated edges -> edge degree ->
  z-score -> outlier flag -> groups -> decode

``run_resolution`` returns every intermediate table, so reports and audits
reuse one run instead of recomputing it. Each table that later steps read more
than once is stored when it is ready: as files, or as a published table
of the run's folder if it has one. The component search, the longest step, runs
only for results that need groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idstitch.functions.columns import asc_nulls_last
from idstitch.operators import components as cc
from idstitch.operators import encode, outliers, prepare
from idstitch.operators.outliers import NORMAL, OUTLIER
from idstitch.sources import store
from idstitch.sources.pairs import PAIR_COLUMNS

GROUPS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)


@dataclass
class Resolution:
    """All tables of one resolution run."""

    windowed: DataFrame
    dictionary: DataFrame
    # observed_at, src, type_1, dst, type_2, edge_source, edge_id, edge_degree, z_score, anomaly;
    # only src, dst and the last three if the run was made without first sightings
    edges: DataFrame
    params: dict = field(default_factory=dict)
    run_dir: str | None = None  # where the rounds of the component search are kept, if at all
    on_round: Callable[[int, int], None] | None = None

    @cached_property
    def components(self) -> DataFrame:
        """``(node_id, group_id, last_round)`` for the ends of Normal edges."""
        state_dir = f"{self.run_dir}/components" if self.run_dir else None
        return cc.normal_components(self.edges, state_dir=state_dir, on_round=self.on_round)

    @property
    def labelled_edges(self) -> DataFrame:
        """Edges with the component label on Normal edges and NULL on outliers."""
        comp = self.components.select(F.col("node_id").alias("_n"), F.col("group_id").alias("_g"))
        e = self.edges
        return e.join(comp, e["src"] == comp["_n"], "left").select(
            *e.columns, F.when(F.col("anomaly") == NORMAL, F.col("_g")).cast("long").alias("group_id")
        )

    @property
    def groups(self) -> DataFrame:
        """The final ``(group_id, value, type)`` table."""
        return groups_from_components(self.edges, self.components, self.dictionary)

    @property
    def members(self) -> DataFrame:
        """The lookup without group sizes: it costs less, and no step gathers a large group in one task."""
        return group_members(self.components, self.dictionary)

    @property
    def lookup(self) -> DataFrame:
        """Unique identifier -> group lookup (identifiers on Normal edges only)."""
        return identity_lookup(self.components, self.dictionary)


def run_resolution(
    pairs: DataFrame,
    *,
    window_days: int = 720,
    as_of: dt.date | str | None = None,
    z_threshold: float | None = 3.0,
    match_on: str = "value_type",
    run_dir: str | None = None,
    resume: bool = True,
    on_round: Callable[[int, int], None] | None = None,
    first_sightings: bool = True,
) -> Resolution:
    """Run the resolution up to the flagged edges; groups follow when they are asked for.

    ``pairs`` has the six pair columns (extra columns are ignored).
    ``z_threshold=None`` turns outlier flagging off. ``match_on`` is
    ``"value_type"`` (exact identifier) or ``"value"`` (value alone, types
    ignored).

    With ``run_dir``, the tables ``dictionary``, ``encoded_edges`` and
    ``scored_edges`` and the rounds of the component search are published
    below it, and those already complete there are read, not computed again.
    With ``resume=False`` the three tables are replaced instead, and the rounds
    are not kept.

    ``first_sightings=False`` leaves edges without their first sighting (time,
    source and types) and fingerprint, which are most of what an edge takes up.
    Groups and outliers don't depend on them.
    """
    as_of = prepare.resolve_as_of(as_of)
    spark = pairs.sparkSession

    def stored(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if run_dir is None:
            return build().transform(store.as_files)
        if not resume or store.current_version(spark, f"{run_dir}/{name}") is None:
            store.publish(build(), f"{run_dir}/{name}")
        return store.read_table(spark, f"{run_dir}/{name}")

    windowed = prepare.filter_lookback(pairs.select(*PAIR_COLUMNS), window_days, as_of)
    dictionary = stored("dictionary", lambda: encode.build_dictionary(windowed))

    def encoded_edges() -> DataFrame:
        found = encode.distinct_edges(windowed, dictionary, match_on)
        return encode.with_fingerprint(found) if first_sightings else found.select("src", "dst")

    encoded = stored("encoded_edges", encoded_edges)
    folder = store.work_dir(spark, "degrees")

    def scored() -> DataFrame:
        # Numbers alone go through the joins of the degrees; the rest of an edge follows once.
        degrees = store.as_files(outliers.edge_degrees(encoded.select("src", "dst")), folder)
        flagged = outliers.flag_outliers(outliers.score_edges(degrees), z_threshold)
        if not first_sightings:
            return flagged
        whole = encode.with_fingerprint(encoded.drop("edge_id").join(flagged, ["src", "dst"]))
        return whole.select(*encoded.columns, "edge_degree", "z_score", "anomaly")

    edges = stored("scored_edges", scored)
    store.remove_work_dir(spark, folder)
    params = dict(window_days=window_days, as_of=as_of, z_threshold=z_threshold, match_on=match_on)
    return Resolution(windowed, dictionary, edges, params, run_dir if resume else None, on_round)


def groups_from_components(edges: DataFrame, components: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(group_id, value, type)``: each end of a Normal edge with its group, of an outlier edge with NULL.

    An identifier with edges of both kinds has both rows.
    """
    out_edges = edges.where(F.col("anomaly") == OUTLIER)
    out_ends = out_edges.select(
        F.inline(F.array(F.struct(F.col("src").alias("node_id")), F.struct(F.col("dst").alias("node_id"))))
    ).distinct().select(F.lit(None).cast("long").alias("group_id"), "node_id")
    ends = components.select("group_id", "node_id").unionByName(out_ends)
    d = dictionary.select("node_id", "value", "type")
    return ends.join(d, "node_id").select(F.col("group_id").cast("long"), "value", "type")


def group_members(components: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(value, type, group_id)``, one row per identifier on a Normal edge."""
    d = dictionary.select("node_id", "value", "type")
    return components.join(d, "node_id").select("value", "type", "group_id")


def identity_lookup(components: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(value, type, group_id, n_members)``, one row per identifier on a Normal edge.

    Group sizes are aggregated and joined back rather than counted in a
    window, so one giant group does not land in a single task.
    """
    members = group_members(components, dictionary)
    sizes = components.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members"))
    return members.join(sizes, "group_id").select("value", "type", "group_id", "n_members")


def write_resolution(pairs: DataFrame, run_dir: str, *, ordered: bool = False, **params) -> DataFrame:
    """The whole job (``params`` as in ``run_resolution``): all its tables replaced, the groups returned.

    Publishes ``dictionary``, ``encoded_edges``, ``scored_edges``, ``edges``
    (the finished working table, see ``audit_arcs``) and ``groups`` below
    ``run_dir``. ``ordered`` stores the groups sorted by group, type and value,
    NULLs last.
    """
    res = run_resolution(pairs, run_dir=run_dir, resume=False, **params)
    store.publish(audit_arcs(res), f"{run_dir}/edges")
    groups = res.groups
    if ordered:
        groups = groups.orderBy(*asc_nulls_last("group_id", "type", "value"))
    store.publish(groups, f"{run_dir}/groups")
    return store.read_table(pairs.sparkSession, f"{run_dir}/groups")


def audit_arcs(res: Resolution, *, run_at: dt.datetime | None = None) -> DataFrame:
    """The finished edge working table: each edge and its mirror, fully annotated.

    ``last_round`` is the last round of the component search that joined the
    edge's first end to another node, NULL if none did; ``updated_at`` is one
    time per run.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    arcs = cc.mirror_edges(
        res.edges.select("observed_at", "src", "dst", "edge_id", "edge_degree", "edge_source", "z_score", "anomaly")
    )
    comp = res.components.select(F.col("node_id").alias("src"), "group_id", "last_round")
    normal = F.col("anomaly") == NORMAL
    return arcs.join(comp, "src", "left").select(
        "observed_at", "src", "dst", "edge_id",
        F.when(normal, F.col("group_id")).cast("long").alias("group_id"),
        F.col("edge_degree").cast("long"), "edge_source", F.col("z_score").cast("double"), "anomaly",
        F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("updated_at"),
        F.when(normal, F.col("last_round")).cast("int").alias("last_round"),
    )


def stage_counts(res: Resolution) -> DataFrame:
    """Rows each step touched: degree, stats and mirror touch every edge; seed the Normal ones."""
    counts = res.edges.agg(
        F.count(F.lit(1)).cast("long").alias("degree"),
        F.count(F.lit(1)).cast("long").alias("stats"),
        F.count_if(F.col("anomaly") == NORMAL).cast("long").alias("seed"),
        F.count(F.lit(1)).cast("long").alias("mirror"),
    )
    return counts.unpivot([], ["degree", "stats", "seed", "mirror"], "stage", "n_rows").select(
        "stage", F.col("n_rows").cast("long")
    )


def convergence_trace(arcs: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(round, n_changed)`` for every label round up to the first with no change."""
    rows: list[tuple[int, int]] = []
    cc.label_rounds(arcs, max_rounds=max_rounds, on_round=lambda k, n: rows.append((k, n)))
    schema = T.StructType(
        [T.StructField("round", T.IntegerType()), T.StructField("n_changed", T.LongType())]
    )
    return arcs.sparkSession.createDataFrame(rows, schema)


def seeded_arcs(res: Resolution) -> DataFrame:
    """The mirrored, seeded edge set that the label rounds start from."""
    return cc.mirror_edges(
        cc.seed_groups(res.edges).select("src", "dst", "edge_id", "group_id", "edge_degree", "z_score", "anomaly")
    )
