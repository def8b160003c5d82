"""Near-duplicate detection using a Chosen Path set similarity join (Christiani et al., 2018).

Each tree node selects a few MinHash functions and routes every text to one child per function, keyed
by its MinHash token. Similar texts are likely to collide on at least one path, and independent trees
raise that probability to the target recall. Small nodes are compared by brute force: candidates are
filtered by sketch, then verified on the full shingle sets, so there are no false positives.

Only connected components are needed, so the cost stays linear for large clusters. Exact duplicates
are collapsed first. An oversized root node is split into salt buckets that each include the node's
most central text (its hub), which already connects the many variants of a single original. After
that, only texts outside a node's largest component (outsiders) need to be matched. Those too similar
to the rest for branching to be cheaper are compared with the whole node, one tile (pair of buckets)
at a time. The others branch further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from pumpcast.files import materialize
from pumpcast.llm import shingles
from pumpcast.llm.arrays import make_sliced_udf
from pumpcast.llm.components import LINKS, connected_components
from pumpcast.llm.rows import (
    broadcast_if_small,
    filter_kept_rows,
    join_lookup,
    text_digest,
    valid_utf8_text,
)
from pumpcast.llm.shingles import SKETCH_TOKENS

# Maximum total load of a leaf node. Each text has a load of 1, plus 1 per ``_BYTES_PER_LOAD`` bytes.
LEAF_LOAD = 256
_BYTES_PER_LOAD = 16_384
# Branching replicates all of a node's members, so a node only branches if its outsiders would fill
# more than this many leaves.
FEW_LEAVES = 4
# Number of member sketches sampled to estimate a text's mean similarity to its node.
_SAMPLED_MEMBERS = 16


def compute_forest_shape(percent: int, recall: float) -> tuple[int, int]:
    """Return the branching factor and tree count that reach ``recall`` at the threshold, at any depth."""
    threshold = percent / 100
    n_branches = math.ceil(1.5 / threshold)
    survival_prob = 1.0
    for _ in range(100):
        survival_prob = 1 - (1 - threshold * survival_prob) ** n_branches
    return n_branches, math.ceil(
        math.log(1 - recall) / math.log(max(1 - survival_prob, 1e-12))
    )


def _slice_sketch(sketch_col: str, start: Column | int, count: int = 1) -> Column:
    return substring(sketch_col, lit(2 * start + 1).cast("int"), lit(2 * count))


def _salt(n_buckets: Column) -> Column:
    return pmod(xxhash64("node", "vertex"), n_buckets)


def _num_salt_buckets(load: Column) -> Column:
    return ceil(load / LEAF_LOAD)


def _build_representative_sketches(members: DataFrame) -> DataFrame:
    """Build each node's ``typical`` sketch by concatenating sketch slices from random members."""
    slice_size = SKETCH_TOKENS // _SAMPLED_MEMBERS
    slices = [
        min_by(
            _slice_sketch("sketch", start, slice_size),
            xxhash64("node", "vertex", lit(start)),
        )
        for start in range(0, SKETCH_TOKENS, slice_size)
    ]
    return members.groupBy("node").agg(concat(*slices).alias("typical"))


def _centrality() -> Column:
    """Estimate a member's mean similarity to its node as the fraction of tokens matching ``typical``."""
    positions = sequence(lit(0), lit(SKETCH_TOKENS - 1))
    matches = F.filter(
        positions, lambda i: _slice_sketch("sketch", i) == _slice_sketch("typical", i)
    )
    return size(matches) / SKETCH_TOKENS


def _replicate_hubs(members: DataFrame) -> DataFrame:
    """Replicate each node's most central member to every salt bucket (``part``) except its own."""
    joined = join_lookup(
        members,
        materialize(_build_representative_sketches(members)),
        ["node"],
        ["vertex"],
    )
    hubs = joined.groupBy("node", "parts").agg(
        F.max(struct(_centrality(), "vertex")).vertex.alias("vertex")
    )
    replicated = hubs.selectExpr("*", "explode(sequence(0L, parts - 1)) AS part")
    return replicated.filter(col("part") != _salt(col("parts")))


def _estimate_replication(
    similarity: Column, n_leaves: Column, n_branches: int
) -> Column:
    """Estimate how many rows a text with this mean similarity produces before all its nodes are leaves."""
    similarity = least(greatest(similarity, lit(0.01)), lit(0.99))
    depth = -log(n_leaves) / log(similarity)
    return (
        n_branches
        * (depth + 1)
        * F.pow(greatest(n_branches * similarity, lit(1.0)), depth)
    )


def _mark_outsiders(members: DataFrame, n_branches: int) -> DataFrame:
    """Return members of multi-component nodes, flagged ``outsider`` if not in the largest component.

    ``should_branch`` flags outsiders that are replicated less by branching than by being compared with
    every leaf of their node.
    """
    loads = members.groupBy("node", "component").agg(F.sum("load").alias("load"))
    node_stats = loads.groupBy("node").agg(
        expr("max(struct(load, component)).component AS main"),
        expr("sum(load) - max(load) AS outside"),
        (F.sum("load") / LEAF_LOAD).alias("leaves"),
    )
    can_branch = col("outside") > FEW_LEAVES * LEAF_LOAD
    is_outsider = col("component") != col("main")
    nodes = node_stats.filter("outside > 0").join(
        _build_representative_sketches(members), "node"
    )
    nodes = materialize(nodes.withColumn("typical", when(can_branch, col("typical"))))
    is_cheaper = _estimate_replication(_centrality(), col("leaves"), n_branches) < col(
        "leaves"
    )
    flags = is_outsider.alias("outsider"), (
        is_outsider & can_branch & is_cheaper
    ).alias("should_branch")
    return materialize(
        join_lookup(members, nodes, ["node"], ["vertex"]).select(
            *members.columns, *flags
        )
    )


def _generate_candidate_tiles(
    members: DataFrame, n_branches: int
) -> Iterator[DataFrame]:
    """Expand oversized nodes level by level, yielding the candidate tiles for each level.

    An outsider that doesn't branch is a ``probe``: it is compared with all members of its node and
    excluded from deeper levels.
    """
    while not (members := materialize(members)).isEmpty():
        flagged = _mark_outsiders(members, n_branches)
        branching_load = expr("sum(if(should_branch, load, 0))")
        should_split = branching_load > FEW_LEAVES * LEAF_LOAD
        probe_load = expr("sum(if(outsider, load, 0))") - when(
            should_split, branching_load
        ).otherwise(0)
        nodes = flagged.groupBy("node").agg(
            _num_salt_buckets(probe_load).alias("probe_parts"),
            _num_salt_buckets(F.sum("load") - probe_load).alias("other_parts"),
            should_split.alias("branches"),
        )
        planned = join_lookup(flagged, materialize(nodes), ["node"], ["vertex"])
        planned = planned.withColumn(
            "probe", expr("outsider AND NOT (should_branch AND branches)")
        )

        # A tile pairs a probe bucket with any other bucket. The largest component is in the later buckets.
        n_probe_buckets = col("probe_parts")
        n_other_buckets = col("other_parts")
        non_probe_bucket = n_probe_buckets + _salt(n_other_buckets)
        bucket = when(col("probe"), _salt(n_probe_buckets)).otherwise(non_probe_bucket)
        partner_expr = "explode(sequence(0L, probe_parts + if(probe, other_parts, 0) - 1)) AS partner"
        paired = (
            planned.filter(n_probe_buckets > 0)
            .withColumn("own", bucket)
            .selectExpr("*", partner_expr)
        )
        yield paired.filter("own != partner").selectExpr(
            "xxhash64(node, least(own, partner), greatest(own, partner)) AS tile",
            *members.columns,
        )

        n_choices = lit(SKETCH_TOKENS // n_branches)
        choices = [pmod(xxhash64("node", lit(i)), n_choices) for i in range(n_branches)]
        tokens = [
            _slice_sketch("sketch", choice * n_branches + i)
            for i, choice in enumerate(choices)
        ]
        children = array(
            *[xxhash64("node", lit(i), token) for i, token in enumerate(tokens)]
        )
        branching = planned.filter("branches AND NOT probe")
        members = branching.withColumn("node", explode(children)).select(
            members.columns
        )


@dataclass(frozen=True)
class _SimilarityJoin:
    """State for one join: ``bodies`` holds each row's text, ``texts`` one ``vertex`` per distinct text."""

    bodies: DataFrame
    texts: DataFrame
    shingle_words: int
    percent: int

    def links(self, tiles: DataFrame) -> DataFrame:
        """Find verified edges within each tile, fetching full texts only for sketch-matched candidates."""
        members = tiles.select("tile", "vertex", "component", "n_shingles", "sketch")
        candidates = materialize(
            members.repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(
                partial(shingles.suspect_groups, percent=self.percent),
                "group long, vertex long",
            )
            .distinct()
        )
        keys = self.texts.join(candidates, "vertex", "semi").select("origin", "vertex")
        full_texts = self.bodies.join(
            broadcast_if_small(materialize(keys)), "origin"
        ).select("vertex", "text")
        verify = partial(
            shingles.confirmed_links, width=self.shingle_words, percent=self.percent
        )
        return (
            candidates.join(full_texts.dropDuplicates(["vertex"]), "vertex")
            .repartition("group")
            .sortWithinPartitions("group")
            .mapInArrow(verify, LINKS)
        )

    def components(self, n_branches: int) -> DataFrame:
        members = self.texts.select("vertex", "load", explode("roots").alias("node"))
        nodes = members.groupBy("node").agg(
            _num_salt_buckets(F.sum("load")).alias("parts"), F.count("*").alias("size")
        )
        assigned = materialize(
            join_lookup(
                members, materialize(nodes.filter("size > 1")), ["node"], ["vertex"]
            )
        )
        sketches = self.texts.select("vertex", "n_shingles", "sketch")
        oversized = materialize(assigned.filter("parts > 1").join(sketches, "vertex"))

        salted = assigned.withColumn("part", _salt(col("parts"))).drop("load", "size")
        tile_expr = "xxhash64(node, part) AS tile"
        root_tiles = salted.unionByName(_replicate_hubs(oversized)).selectExpr(
            tile_expr, "vertex", "vertex AS component"
        )
        components = connected_components(
            self.links(root_tiles.join(sketches, "vertex"))
        )

        component_expr = "coalesce(component, vertex) AS component"
        labelled = oversized.join(components, "vertex", "left")
        oversized = labelled.selectExpr(
            "node", "load", component_expr, *sketches.columns
        )
        if deeper_tiles := list(_generate_candidate_tiles(oversized, n_branches)):
            components = connected_components(
                components.union(self.links(reduce(DataFrame.union, deeper_tiles)))
            )
        return components


def label_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    recall: float = 0.9999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_sha256`` for each row.

    Each text is ASCII-lowercased and split into shingles of ``shingle_words`` words; a shorter text is
    a single shingle. Two texts match if their Jaccard similarity is at least ``percent`` percent. A
    pair exactly at the threshold is found with probability about ``recall``, higher if more similar.

    Each component is identified by its smallest id, with nulls last, and one row with that id is kept.
    Null texts and texts without words never match and are always kept. Rows that share an id are
    compared by their own texts, and identical rows count as ordinary duplicates. Other columns are
    ignored, and empty input gives empty output. ``docs`` is scanned up to three times.
    """
    if shingle_words < 1 or not 10 <= percent <= 100 or not 0 < recall < 1:
        raise ValueError(
            "shingles need a word, percent must be 10 to 100, and recall between 0 and 1"
        )
    n_branches, n_trees = compute_forest_shape(percent, recall)
    row_key = struct(
        col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256")
    )
    bodies = docs.select(
        row_key.alias("origin"), valid_utf8_text(text_col).alias("text")
    )
    sketch_fn = partial(
        shingles.sketch_texts, width=shingle_words, n_roots=n_branches * n_trees
    )
    sketched = bodies.withColumn(
        "set", make_sliced_udf(sketch_fn, shingles.SKETCHED, size=1 << 19)("text")
    )
    load_expr = f"1 + octet_length(text) div {_BYTES_PER_LOAD} AS load"
    rows = materialize(
        sketched.selectExpr(
            "origin.*", "set.*", load_expr, "monotonically_increasing_id() AS row"
        )
    )

    by_digest = rows.filter("n_shingles > 0").groupBy("text_sha256")
    texts = by_digest.agg(
        expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row)) AS first"),
        F.count("*").alias("copies"),
        *[
            first(name).alias(name)
            for name in ("n_shingles", "roots", "sketch", "load")
        ],
    )
    texts = materialize(
        texts.selectExpr(
            "*",
            "struct(first.doc_id, text_sha256) AS origin",
            "monotonically_increasing_id() AS vertex",
        )
    )
    components = _SimilarityJoin(bodies, texts, shingle_words, percent).components(
        n_branches
    )

    joined = texts.join(components, "vertex", "left").withColumn(
        "component", coalesce("component", "vertex")
    )
    groups = joined.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("size")
    )
    canonical = join_lookup(
        joined, materialize(groups.filter("size > 1")), ["component"], ["vertex"]
    )
    canonical = materialize(canonical.select("text_sha256", "keeper"))
    return join_lookup(rows, canonical, ["text_sha256"], ["row"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(keeper.doc_id, doc_id) AS component_id",
        "coalesce(keeper.row = row, true) AS kept",
        "text_sha256",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``label_near_duplicates`` marks as kept, with all columns unchanged."""
    labels = label_near_duplicates(
        docs, shingle_words, percent, id_col=id_col, text_col=text_col
    )
    return filter_kept_rows(docs, labels, id_col, text_col)
