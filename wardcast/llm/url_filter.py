"""Apply allow and block rules to URLs, and propagate blocks to their aliases.

Redirects and canonical links mark two URLs as aliases of the same page. Connected components over
those links find all of a page's URLs. Only DataFrame operations are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    every,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from wardcast.llm import urls
from wardcast.llm.components import connected_components
from wardcast.llm.frames import skew_safe_join, text_or_empty, unique_column_names
from wardcast.llm.storage import Store, materialise_table, working_tables

ALLOW, BLOCK = "allow", "block"


def extract_declared_links(pages_df: DataFrame) -> DataFrame:
    """Return (source, target) for each canonical link and meta refresh in ``pages_df`` (url, html)."""
    raw_target = explode(urls.extract_declared_targets(text_or_empty("html"))).alias(
        "target"
    )
    links_df = pages_df.select(text_or_empty("url").alias("source"), raw_target)
    links_df = links_df.withColumn(
        "target", urls.resolve_url(col("source"), col("target"))
    )
    return links_df.withColumn("target", urls.remove_dot_segments(col("target")))


def filter_urls(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Add or replace host, path, rule, verdict and blocked_alias in ``pages_df`` (url, html).

    ``rules_df`` has (action, host, path), where the action is ``allow`` or ``block``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest match takes
    precedence, and ties resolve to ``allow``. ``redirects_df`` optionally supplies a crawl's
    (source, target) redirects in addition to the links declared in the pages.

    A direct rule match always takes precedence over aliases. An unmatched page is blocked if a rule
    blocks any of its aliases, crawled or not, and no rule allows any of them. ``blocked_alias`` then
    holds the first blocked URL in sort order. All other pages are allowed.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Null
    HTML yields no links. Links with a null endpoint are ignored, as are rules without a host or a
    valid action. A null rule path matches every path. Duplicate rows get the same verdict, and
    empty inputs are supported.
    """
    url = text_or_empty("url")
    rule_index = _RuleIndex.of(rules_df)
    with working_tables(pages_df.sparkSession, "url-filter") as store:
        links_df = extract_declared_links(pages_df)
        if redirects_df is not None:
            links_df = links_df.union(
                redirects_df.select(text_or_empty("source"), text_or_empty("target"))
            )
        aliases_df = materialise_table(
            _find_blocked_aliases(store(links_df), rule_index, store), "blocked-aliases"
        )

    verdicts_df = skew_safe_join(
        rule_index.apply(pages_df, url), urls.normalise_url(url), aliases_df
    )
    alias_verdict = when(col("blocked_alias").isNotNull(), BLOCK).otherwise(ALLOW)
    return verdicts_df.withColumn("verdict", coalesce("verdict", alias_verdict))


class _RuleIndex(NamedTuple):
    """Rules grouped by domain, with the maximum number of labels in any of those domains."""

    by_domain: DataFrame
    most_labels: int

    @classmethod
    def of(cls, rules_df: DataFrame) -> _RuleIndex:
        domain = urls.extract_host(concat(lit("://"), text_or_empty("host")))
        prefix = text_or_empty("path")
        name = concat(domain, prefix)
        action = text_or_empty("action")
        # Struct ordering defines precedence: longest rule first, then "allow" before "block".
        fields = {
            "rank": -length(name),
            "action": action,
            "name": name,
            "prefix": prefix,
        }
        rule = struct(*(value.alias(field) for field, value in fields.items()))
        valid_rules_df = rules_df.filter((domain != "") & action.isin(ALLOW, BLOCK))
        domain_rules_df = valid_rules_df.groupBy(domain.alias("domain")).agg(
            collect_set(rule)
        )
        return cls(
            domain_rules_df,
            valid_rules_df.agg(F.max(size(split(domain, r"\.")))).first()[0] or 1,
        )

    def apply(self, df: DataFrame, url: Column) -> DataFrame:
        """Add host, path, rule and verdict. Avoids shuffling ``df`` if the rules can be broadcast."""
        rules_col, *match_cols = unique_column_names(
            df, "rules", *map(str, range(self.most_labels))
        )
        df = df.withColumns(
            {"host": urls.extract_host(url), "path": urls.extract_path(url)}
        )
        matching_rules = F.filter(
            rules_col, lambda rule: col("path").startswith(rule["prefix"])
        )
        for num_labels, match_col in enumerate(match_cols, 1):
            parent_domain = substring_index("host", ".", -num_labels)
            df = skew_safe_join(
                df, parent_domain, self.by_domain.toDF("domain", rules_col)
            )
            df = df.withColumn(match_col, array_min(matching_rules))
        best_match = array_min(array(*match_cols))
        result_cols = {"rule": best_match["name"], "verdict": best_match["action"]}
        return df.withColumns(result_cols).drop(rules_col, *match_cols)


def _find_blocked_aliases(
    links_df: DataFrame, rule_index: _RuleIndex, store: Store
) -> DataFrame:
    """Return (node, blocked_alias) for URLs in components with a block and no allow verdict."""
    endpoints = [urls.normalise_url(col(name)).alias(name) for name in links_df.columns]
    components_df = connected_components(links_df.select(*endpoints), store)

    url = col("url")
    urls_df = links_df.select(explode(array(*links_df.columns)).alias("url"))
    verdicts_df = rule_index.apply(urls_df.distinct(), url)
    nodes_df = verdicts_df.select(
        urls.normalise_url(url).alias("node"), "verdict"
    ).dropna(subset="node")
    nodes_df = nodes_df.distinct().join(components_df, "node", "left")
    nodes_df = store(nodes_df.withColumn("component", coalesce("component", "node")))

    blocked_df = (
        nodes_df.dropna(subset="verdict")
        .groupBy("component")
        .agg(
            F.min("node").alias("blocked_alias"),
            every(col("verdict") == BLOCK).alias("all"),
        )
        .filter(col("all"))
        .drop("all")
    )
    members_df = skew_safe_join(
        nodes_df, col("component"), blocked_df, "inner", spread=col("node")
    )
    return members_df.select("node", "blocked_alias").distinct()
