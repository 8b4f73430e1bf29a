"""Extract the main text of web pages using per-host template voting.

Scoring a page in isolation is unreliable: a long legal notice can outscore a short article. Pages from the same
host share a template, so each page votes for the path of its best container, Spark aggregates the votes, and a
second pass extracts every page at the top-ranked paths. The same aggregation detects notices inside those
containers: child elements (boxes) whose text repeats across different articles.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.columns import add_arrow_columns, unique_column_name, sanitize_text
from lanewise.llm.page_layout import PageLayout
from lanewise.operators.hot_keys import join_summary
from lanewise.operators.ranking import top_per_key
from lanewise.workspace import store

# A box is a notice if each of its text variants appears, on average, in at least this many distinct articles.
ARTICLES_PER_WORDING = 5
CANDIDATE_SCHEMA = (
    "path string, text_hash long, boxes array<struct<step: string, wording: long>>"
)


def _host() -> Column:
    """Extract the lowercase host from `url`, without credentials or port. Return an empty string if there is none."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
    return F.lower(F.regexp_extract(sanitize_text("url"), pattern, 1))


def _text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _select_candidate_container(
    page: str,
) -> tuple[str | None, int | None, list[tuple[str, int]]]:
    """Return the best container's path and text hash, plus its boxes that hold less than half of its text."""
    layout = PageLayout(page)
    best = layout.best_container()
    if best is None:
        return None, None, []
    article = layout.text([best])
    boxes = [
        (segment, _text_hash(text))
        for segment, text in layout.boxes(best).items()
        if 2 * len(text) < len(article)
    ]
    return layout.path(best), _text_hash(article), boxes


def _count_path_votes(pages: DataFrame) -> DataFrame:
    """Return `(host, path, step, votes, wordings, pages)` per box and container. Containers have a null `step`."""

    def select_candidates(batch: pa.Array) -> list[tuple]:
        return list(zip(*map(_select_candidate_container, batch.to_pylist())))

    candidates = add_arrow_columns(
        pages.select(_host().alias("host"), "html"),
        [sanitize_text("html")],
        select_candidates,
        CANDIDATE_SCHEMA,
    )
    exploded = candidates.select(
        "host", "path", "text_hash", F.inline(F.array_append("boxes", F.lit(None)))
    )
    return exploded.groupBy("host", "path", "step").agg(
        F.count_distinct("text_hash").alias("votes"),
        F.count_distinct("wording").alias("wordings"),
        F.count("*").alias("pages"),
    )


def rank_content_paths(
    pages: DataFrame, max_paths: int = 3, min_vote_ratio: float = 0.25
) -> DataFrame:
    """Return `(host, paths, notices, pages)` with each host's article container paths, best first.

    A path gets one vote per distinct text found at it, so neither a site-wide notice nor many duplicates of one
    page can win. Each host has up to `max_paths` paths, each with at least two votes and `min_vote_ratio` of the
    top path's votes. Ties are broken by ascending path. `notices` holds the paths of boxes that appear in at
    least `min_vote_ratio` of a path's articles and have few text variants.
    """
    votes = store(_count_path_votes(pages))
    containers = votes.filter("step is null")
    top_paths = top_per_key(
        containers.filter("host != '' and votes > 1"),
        ["host"],
        [F.desc("votes"), "path"],
        max_paths,
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "votes", "path")))
    qualifying = F.filter(
        "ranked",
        lambda entry: entry["votes"] >= min_vote_ratio * F.col("ranked")[0]["votes"],
    )
    paths = (
        top_paths.groupBy("host")
        .agg(ranked.alias("ranked"))
        .select("host", qualifying["path"].alias("paths"))
    )

    notices = (
        votes.filter(
            F.isnotnull("step")
            & (F.col("votes") >= ARTICLES_PER_WORDING * F.col("wordings"))
        )
        .join(
            top_paths.select("host", "path", F.col("votes").alias("articles")),
            ["host", "path"],
        )
        .filter(F.col("votes") >= min_vote_ratio * F.col("articles"))
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.concat_ws(">", "path", "step"))).alias(
                "notices"
            )
        )
    )
    page_counts = containers.groupBy("host").agg(F.sum("pages").alias("pages"))
    return paths.join(notices, "host", "left").join(page_counts, "host", "right")


def _extract_article(
    page: str, paths: list[str] | None, notices: list[str] | None
) -> str:
    layout = PageLayout(page)
    containers = next(filter(None, map(layout.at_path, paths or [])), None)
    if containers is None:
        best = layout.best_container()
        containers = [] if best is None else [best]
    return layout.text(
        containers,
        without=[box for path in notices or [] for box in layout.at_path(path)],
    )


def _extract_batch(*columns: pa.Array) -> tuple[list[str], list[int]]:
    texts = list(map(_extract_article, *(column.to_pylist() for column in columns)))
    return texts, [len(text) for text in texts]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the article `text` (one block per line) and its length in code points, `n_chars`, to `(url, html)` rows.

    Each page is extracted at the first matching path from `rank_content_paths`. If no path matches or the page
    has no host, its own best container is used. Menus, headers, footers, sidebars, notices, ads, forms, comments
    and hidden elements are removed; the headline in an article's own header is kept. Null or boilerplate-only
    HTML produces an empty string. Malformed, truncated and very long markup is parsed on a best-effort basis.
    """
    host_summary = rank_content_paths(pages)
    host_col, paths, notices, count_col = temp_cols = [
        unique_column_name(pages, name) for name in host_summary.columns
    ]
    pages_with_host = pages.withColumn(host_col, _host())
    joined = join_summary(
        pages_with_host,
        host_summary.toDF(*temp_cols),
        host_col,
        count_col,
        ["url", "html"],
        "left",
    )
    inputs = [sanitize_text("html"), F.col(paths), F.col(notices)]
    return add_arrow_columns(
        joined, inputs, _extract_batch, "text string, n_chars long"
    ).drop(*temp_cols)
