"""Classify URLs by explicit rules, falling back to a per-host tree of path templates.

Paths are normalized by replacing numbers and hexadecimal ids with `*`; the result is the `shape`
column. A host's shapes form a prefix tree with one level per segment. At each level, rare branches
are pooled into a wildcard, and branches whose labels do not differ significantly are merged, so that
each template has as much support as the labels allow. A URL is matched as deep in the tree as
possible, following the wildcard when its segment has no branch. It is blocked if that node's purity
(the smoothed fraction of bad labels) is high.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.functions.columns import deduplicate_names
from townscope.llm.corpus import steps
from townscope.llm.expressions import ascii_lower
from townscope.operators.relational import aggregate_for_skew_join, union_all
from townscope.sources.folders import Materializer, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_VARIABLE_PART_PATTERN = r"(?<![\w-])(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{8,}+(?!\w)|[0-9]+"
_NODE_KEY = ["host", "template"]
_WILDCARD = "/*"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
# Bucket width for the bad-label rate. Each node has one leader (merge candidate) per bucket.
_LEADER_STEP = 0.1


@dataclass(frozen=True)
class Rule:
    """An allow or block verdict for a host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for learning path templates.

    A segment with fewer than `min_support` URLs is treated as a wildcard. Branches are not merged if
    their bad-label rates differ by more than `max_z` standard errors. There is no depth limit: a
    node can split as long as it has the minimum support and at least one label. Purity is smoothed
    with `prior_weight` pseudo-labels, of which the fraction `prior` is bad.
    """

    min_support: int = 5
    max_z: float = 2.58
    prior: float = 0.5
    prior_weight: float = 2.0


@dataclass(frozen=True)
class PathTree:
    """The prefix trees of all hosts, as node and edge tables. Each root has an empty template.

    `nodes` has `host`, `template`, `purity` and `trunk`, the common prefix of the remaining segments
    of the node's URLs. The node's `edges` follow that prefix, each mapping a `branch` to a `child`.
    """

    nodes: DataFrame
    edges: DataFrame


def extract_host(url: Column) -> Column:
    """Return the text after the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`. Without `://`, host and path are empty."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(path, _VARIABLE_PART_PATTERN, "*")


def _init_at_root(paths: DataFrame) -> DataFrame:
    segments = F.regexp_extract_all("shape", F.lit("/[^/]*+"), 0)
    return paths.withColumns({"segments": segments, "template": F.lit("")})


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _merge_similar_branches(branches: DataFrame, max_z: float) -> DataFrame:
    """Assign each branch the `name` of its merged group, such as `/{en,...}`."""
    bad, labelled = F.col("bad"), F.col("labelled")

    def has_similar_rate(leader: Column) -> Column:
        pooled_rate = (bad + leader["bad"]) / (labelled + leader["labelled"])
        std_error = F.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / leader["labelled"])
        )
        return (
            F.abs(bad / labelled - leader["bad"] / leader["labelled"])
            <= max_z * std_error
        )

    rate_buckets = branches.where(labelled > 0).groupBy(
        *_NODE_KEY, F.floor(bad / labelled / _LEADER_STEP)
    )
    leaders = rate_buckets.agg(
        F.max(F.struct("labelled", "bad", "branch")).alias("leader")
    )
    ranked_leaders = F.sort_array(F.collect_list("leader"), asc=False).alias("leaders")
    with_leaders = branches.join(
        aggregate_for_skew_join(leaders, _NODE_KEY, ranked_leaders), _NODE_KEY, "left"
    )
    best_leader = F.when(
        labelled > 0, F.get(F.filter("leaders", has_similar_rate), 0)["branch"]
    )
    assigned = with_leaders.select(
        *_NODE_KEY, "branch", F.coalesce(best_leader, "branch").alias("leader")
    )

    group_key = [*_NODE_KEY, "leader"]
    with_group_size = assigned.join(
        aggregate_for_skew_join(assigned, group_key, F.count("*").alias("members")),
        group_key,
    )
    merged_name = F.format_string("/{%s,...}", F.substr("leader", F.lit(2)))
    name = F.when(F.col("members") > 1, merged_name).otherwise(F.col("branch"))
    return with_group_size.select(*_NODE_KEY, "branch", name.alias("name"))


def _common_prefix(
    left: Column, right: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the longest prefix of `left` whose segments match `right` under `predicate`."""
    matches = F.zip_with(
        left, right, lambda a, b: a.isNotNull() & b.isNotNull() & predicate(a, b)
    )
    return F.slice(
        left, 1, F.array_position(F.array_append(matches, False), False).cast("int") - 1
    )


def _aggregate_nodes(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Aggregate paths by their current node, and flag the nodes to split in `forks`."""
    first = F.min("segments")
    last = F.max("segments")
    prior_weight = settings.prior_weight
    purity = (F.sum("bad") + settings.prior * prior_weight) / (
        F.sum("labelled") + prior_weight
    )
    should_split = (
        (first != last)
        & (F.sum("urls") >= settings.min_support)
        & (F.sum("labelled") > 0)
    )
    bounds = first.alias("first"), last.alias("last")
    nodes = paths.groupBy(*_NODE_KEY).agg(
        purity.alias("purity"), should_split.alias("forks"), *bounds
    )
    trunk = _common_prefix(F.col("first"), F.col("last"), operator.eq).alias("trunk")
    return nodes.select(*_NODE_KEY, "purity", "forks", trunk)


def _advance_past_trunk(df: DataFrame) -> DataFrame:
    """Skip the `trunk` prefix of `segments` and pop the next element into `segment`."""
    remaining = F.slice("segments", F.size("trunk") + 2, F.size("segments"))
    return df.withColumns(
        {"segment": F.get("segments", F.size("trunk")), "segments": remaining}
    )


def _expand_level(
    paths: DataFrame,
    split_nodes: DataFrame,
    settings: TreeSettings,
    checkpoint: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the outgoing edges of `split_nodes`, and their paths assigned to the child nodes."""
    segment_key = [*_NODE_KEY, "segment"]
    active_paths = _advance_past_trunk(paths.join(split_nodes, _NODE_KEY)).dropna(
        subset="segment"
    )
    with_support = active_paths.join(
        aggregate_for_skew_join(
            active_paths, segment_key, F.sum("urls").alias("support")
        ),
        segment_key,
    )
    branch = F.when(
        F.col("support") >= settings.min_support, F.col("segment")
    ).otherwise(_WILDCARD)
    with_branch = checkpoint(
        with_support.select(*paths.columns, branch.alias("branch"))
    )

    branch_names = _merge_similar_branches(
        checkpoint(with_branch.groupBy(*_NODE_KEY, "branch").agg(*_sums())),
        settings.max_z,
    )
    child = F.concat("template", F.array_join("trunk", ""), "name").alias("child")
    edges = checkpoint(
        branch_names.join(split_nodes, _NODE_KEY).select(*_NODE_KEY, "branch", child)
    )
    child_paths = with_branch.join(edges, [*_NODE_KEY, "branch"]).withColumn(
        "template", F.col("child")
    )
    return edges, child_paths.select(*paths.columns)


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> PathTree:
    """Build a path template tree for every host from all rows of `urls`.

    `urls` has a `url` and a boolean `bad`, which is null for unlabelled rows. Duplicate rows are all
    counted, and empty input gives no trees. Rows are pre-aggregated by normalized path, so a host's
    rows are never collected in one place, however many there are. Each split on the deepest path
    takes one pass; common prefixes take none.
    """
    url, bad = F.col("url"), F.col("bad")
    path_counts = urls.groupBy(
        extract_host(url).alias("host"),
        _normalize_path(extract_path(url)).alias("shape"),
    ).agg(
        F.count("*").alias("urls"),
        F.count(bad).alias("labelled"),
        F.count_if(bad).alias("bad"),
    )
    with steps(urls.sparkSession, "templates") as checkpoint:
        paths = checkpoint(_init_at_root(path_counts).drop("shape"))
        nodes = [checkpoint(_aggregate_nodes(paths, settings))]
        edges = [paths.selectExpr(*_NODE_KEY, "'' AS branch", "'' AS child").limit(0)]
        while not (
            split_nodes := nodes[-1].where("forks").select(*_NODE_KEY, "trunk")
        ).isEmpty():
            level_edges, paths = _expand_level(paths, split_nodes, settings, checkpoint)
            edges.append(level_edges)
            nodes.append(checkpoint(_aggregate_nodes(paths, settings)))
        return PathTree(
            materialize(union_all(nodes).drop("forks")), materialize(union_all(edges))
        )


def _match_templates(paths: DataFrame, tree: PathTree) -> DataFrame:
    """Return the deepest matching `template` and its `purity` for each `host` and `shape`."""
    exact_edges = tree.edges.selectExpr(
        *_NODE_KEY, "branch AS segment", "child AS exact"
    )
    wildcard_edges = tree.edges.where(F.col("branch") == _WILDCARD).selectExpr(
        *_NODE_KEY, "child AS other"
    )
    matched_prefix = _common_prefix(
        F.col("trunk"), F.col("segments"), lambda a, b: a.isin(b, _WILDCARD)
    )
    can_descend = (F.size("followed") == F.size("trunk")) & F.col("segment").isNotNull()
    next_template = F.when(can_descend, F.coalesce("exact", "other")).alias("onward")
    matched_template = F.concat("template", F.array_join("followed", "")).alias(
        "template"
    )
    with steps(paths.sparkSession, "walk") as checkpoint:
        frontier, levels = _init_at_root(paths), []
        while not levels or not frontier.isEmpty():
            current = _advance_past_trunk(
                frontier.join(tree.nodes, _NODE_KEY).withColumn(
                    "followed", matched_prefix
                )
            )
            with_edges = current.join(
                exact_edges, [*_NODE_KEY, "segment"], "left"
            ).join(wildcard_edges, _NODE_KEY, "left")
            levels.append(
                checkpoint(
                    with_edges.select(
                        "host",
                        "shape",
                        "segments",
                        matched_template,
                        "purity",
                        next_template,
                    )
                )
            )
            active_paths = levels[-1].where("onward IS NOT NULL")
            frontier = active_paths.selectExpr(
                "host", "shape", "segments", "onward AS template"
            )
        return materialize(
            union_all(levels).where("onward IS NULL").drop("segments", "onward")
        )


def _best_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the `name` and `verdict` of the longest matching rule. Block rules win ties."""

    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias(
            "verdict"
        )
        return F.when(is_match, F.struct(*fields))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    no_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_rule)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each `url`'s `host` and `path`, and the matching `rule` and `verdict` (null if none)."""
    parsed = df.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    rule = _best_rule(rules, F.col("host"), F.col("path"))
    return parsed.withColumns({"rule": rule["name"], "verdict": rule["verdict"]})


def classify_urls(
    df: DataFrame, tree: PathTree, rules: Sequence[Rule] = (), min_purity: float = 0.8
) -> DataFrame:
    """Add the `apply_rules` columns, `template` and `purity`, and fill in every null `verdict`.

    A URL with no matching rule is blocked if its template's purity is at least `min_purity`, whether
    or not it was in the training data. If its host has no tree, it has no template and is allowed.
    Duplicate rows get identical verdicts, empty input gives empty output, and existing columns with
    any of these names are overwritten.
    """
    with_rules = apply_rules(df, rules)
    paths = with_rules.select(
        "host", _normalize_path(F.col("path")).alias("shape")
    ).distinct()
    templates = _match_templates(paths, tree)
    temp_name = deduplicate_names([*with_rules.columns, "_learned"])[-1]
    matched = F.col(temp_name)
    join_condition = (F.col("host") == matched["host"]) & (
        _normalize_path(F.col("path")) == matched["shape"]
    )
    joined = with_rules.join(
        templates.select(F.struct(*templates.columns).alias(temp_name)),
        join_condition,
        "left",
    )
    verdict = F.coalesce(
        "verdict", F.when(matched["purity"] >= min_purity, BLOCK), F.lit(ALLOW)
    )
    new_columns = {
        "verdict": verdict,
        "template": matched["template"],
        "purity": matched["purity"],
    }
    return joined.withColumns(new_columns).drop(temp_name)
