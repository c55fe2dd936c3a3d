"""Allow or block URLs by explicit rules, falling back to a tree of learned path templates.

Each host's paths form a tree of segments. Segments that look like numbers or identifiers, or are
rare for the host, become wildcards. Branches whose junk rate does not differ significantly from
their siblings' are merged. Each resulting template is classified from the labelled pages it covers.

Only built-in Spark functions are used, and pages are aggregated before the tree is built.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.sharing import bind
from tickloom.llm.corpus import save
from tickloom.operators.joins import join_lookup

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"(?i)\b(?=[a-f-]{0,32}[0-9])[0-9a-f-]{12,}+\b"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
_WILDCARD = "*"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateLimits:
    min_support: int = 3
    """A segment with fewer pages for its host and depth becomes a wildcard."""
    min_labelled: int = 3
    """A branch with fewer labelled pages is never merged with its siblings."""
    max_z: float = 3.0
    """A branch is not merged if its junk rate differs from its siblings' by over this z-score."""
    smoothing: float = 5.0
    """The pseudo-count of pages, at the overall junk rate, added to each template."""
    max_purity: float = 0.7
    """A template with labelled pages is blocked if its smoothed junk rate exceeds this."""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_junk: Column,
    limits: TemplateLimits = TemplateLimits(),
) -> DataFrame:
    """Allow or block each row of ``pages``, which has columns ``page_id`` and ``url``.

    ``is_junk`` labels the rows, and is null for unlabelled ones. Returns ``page_id``, ``host``,
    ``path``, the longest matching ``rule``, the ``verdict``, and the row's ``template`` with its
    ``purity``. Rules take precedence over templates; ties in length go to the first rule listed.

    Null URLs and URLs without ``://`` get an empty host and path and are classified as one group.
    With no labels, every URL not blocked by a rule is allowed. Duplicate rows and rows with a null
    id are counted and returned like any other.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    shape = F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), is_junk.alias("is_junk")
    )
    urls = save(urls.withColumn("shape", shape), "urls")

    rule = _match_longest_rule(rules)
    template_verdict = F.when(F.col("blocked"), "block").otherwise("allow")
    return join_lookup(urls, _build_templates(urls, limits), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def looks_like_junk(
    html: Column, min_letters: int = 200, min_letter_ratio: float = 0.75
) -> Column:
    """Return a weak junk label: true if the visible text's letter count or ratio is too low."""

    def has_too_few_letters(visible_text: Column) -> Column:
        letter_count = F.length(F.regexp_replace(visible_text, r"\P{L}++", ""))
        return letter_count < F.greatest(
            F.lit(min_letters), min_letter_ratio * F.length(visible_text)
        )

    return bind(
        F.regexp_replace(F.regexp_replace(html, _MARKUP_PATTERN, ""), r"\s++", ""),
        has_too_few_letters,
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _build_templates(urls: DataFrame, limits: TemplateLimits) -> DataFrame:
    """Return the ``template``, ``purity`` and ``blocked`` flag for each host and path shape."""
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("is_junk").alias("labelled"),
        F.count_if("is_junk").alias("junk"),
    )
    routes = save(_generalise_paths(shapes, limits), "routes")
    templates = save(_merge_similar_routes(routes, limits), "templates")

    junk_prior = (
        templates.agg(F.try_divide(F.sum("junk"), F.sum("labelled"))).first()[0] or 0.0
    )
    n_labelled = F.sum("labelled")
    purity = F.try_divide(
        F.sum("junk") + limits.smoothing * junk_prior, n_labelled + limits.smoothing
    )
    verdicts = templates.groupBy("host", "template").agg(
        purity.alias("purity"),
        ((n_labelled > 0) & (purity > limits.max_purity)).alias("blocked"),
    )
    return join_lookup(
        templates.drop("labelled", "junk"), verdicts, ["host", "template"]
    )


def _generalise_paths(shapes: DataFrame, limits: TemplateLimits) -> DataFrame:
    """Compute each shape's ``route``: its path segments, with rare ones replaced by wildcards."""
    segments = shapes.select(
        "*", F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    )
    # A path may have thousands of segments, so keep the full shape only on the first segment's row.
    segments = segments.withColumns(
        {"key": F.md5("shape"), "shape": F.when(F.col("depth") == 0, F.col("shape"))}
    )
    segment_keys = ["host", "depth", "segment"]
    support = segments.groupBy(*segment_keys).agg(F.sum("pages").alias("support"))
    frequent_segments = support.where(F.col("support") >= limits.min_support)
    is_fixed = F.col("support").isNotNull() | (F.col("segment") == "")
    route_segment = F.struct(
        "depth", F.when(is_fixed, F.col("segment")).otherwise(_WILDCARD).alias("name")
    )
    return (
        join_lookup(segments, frequent_segments, segment_keys, "left")
        .groupBy("host", "key", "labelled", "junk")
        .agg(
            F.max("shape").alias("shape"),
            F.array_sort(F.collect_list(route_segment))["name"].alias("route"),
        )
    )


def _merge_similar_routes(routes: DataFrame, limits: TemplateLimits) -> DataFrame:
    """Compute each route's ``template`` by merging similar sibling branches.

    Segments are preserved down to the deepest branch that cannot be merged. All deeper branches
    are similar to their siblings and are replaced by wildcards.
    """

    def hash_prefix(length: Column) -> Column:
        return F.xxhash64("host", length, F.slice("route", 1, length))

    depth = F.col("depth")
    prefixes = routes.select(
        "*", F.explode(F.sequence(F.lit(1), F.size("route"))).alias("depth")
    )
    prefixes = prefixes.withColumns(
        {"parent": hash_prefix(depth - 1), "branch": hash_prefix(depth)}
    )
    branch_counts = prefixes.groupBy("parent", "branch").agg(
        F.sum("labelled").alias("labelled"), F.sum("junk").alias("junk")
    )
    parent_counts = prefixes.groupBy("parent").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("junk").alias("all_junk")
    )
    unmerged = join_lookup(branch_counts, parent_counts, ["parent"]).where(
        _differs_from_siblings(limits)
    )
    max_depths = (
        join_lookup(prefixes, unmerged.select("branch"), ["branch"])
        .groupBy("host", "key")
        .agg(F.max("depth").alias("kept"))
    )
    fixed_depth = F.coalesce("kept", F.lit(1))
    segments = F.transform(
        "route",
        lambda segment, i: F.when(i < fixed_depth, segment).otherwise(_WILDCARD),
    )
    return routes.join(max_depths, ["host", "key"], "left").select(
        "host",
        "shape",
        "labelled",
        "junk",
        F.array_join(segments, "/").alias("template"),
    )


def _differs_from_siblings(limits: TemplateLimits) -> Column:
    """Compare a branch's junk rate with its pooled siblings' using a two-proportion z-test.

    A branch with too few labelled pages always counts as different.
    """
    n_branch = F.col("labelled")
    n_total = F.col("all_labelled")
    pooled_rate = F.try_divide("all_junk", n_total)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * n_branch
        * F.try_divide(n_total - n_branch, n_total)
    )
    is_significant = F.abs(
        F.col("junk") - n_branch * pooled_rate
    ) > limits.max_z * F.sqrt(variance)
    return (n_branch < limits.min_labelled) | (n_branch < n_total) & is_significant
