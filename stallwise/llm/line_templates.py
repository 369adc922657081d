"""Removal of boilerplate lines, including those that differ only in a name, date or number.

Lines are routed through a fixed-depth parse tree, first by token count and then by their leading
tokens (He, Zhu, Zheng and Lyu, "Drain: an online log parsing approach with fixed depth tree",
2017). Within a leaf, a line's template is the line with its variable fields replaced by ``<*>``:

* Tokens containing a digit are masked, as they are during routing, unless they make up over two
  thirds of the line's tokens: in a mostly numeric line, the numbers are the content.
* The other tokens are ranked by support, the number of lines in the leaf with the same token at
  the same position. The top ``similarity`` fraction is constant. Tokens with at most half the
  lowest support in that fraction are variable.

Fields are classified by frequency rather than by merging lines sequentially, so the result
doesn't depend on line order, and no leaf, however large, has to be processed in a single task.

Templates and short lines can repeat by chance, so they must appear in many texts to count as
recurring. A long line recurs as soon as two texts contain it verbatim, digits included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from stallwise.llm.decisions import document_key, min_document_key, join_decisions
from stallwise.operators.joins import BLOCK_ROWS, join_lookup
from stallwise.sources.scratch import stage

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


@dataclass(frozen=True)
class TemplateRule:
    """Configuration for detecting recurring lines.

    The first ``depth`` tokens select the leaf. A template recurs if it appears in at least
    ``min_documents`` distinct texts.

    A line with at least ``long_tokens`` tokens recurs if two texts contain it verbatim. So does one
    with at least ``long_chars`` characters, since not every script separates words with spaces.

    With ``keep_first``, a template is kept in the text with the lowest id and in its duplicates.
    """

    depth: int = 2
    similarity: float = 0.7
    min_documents: int = 10
    keep_first: bool = False
    long_tokens: int = 5
    long_chars: int = 40

    def __post_init__(self) -> None:
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(
                "needs a depth from 1, a similarity up to 1, and two documents"
            )
        if self.long_tokens < 1 or self.long_chars < 1:
            raise ValueError("a long line needs a token and a character")


def _tokenize_line() -> Column:
    return regexp_extract_all("line", lit(r"\S+"), 0)


def _mask_tokens(tokens: Column) -> Column:
    return regexp_replace(array_join(tokens, " "), _TOKEN_WITH_DIGIT, WILDCARD)


def _explode_lines(documents: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank ``line``, with its ``tokens`` and tree path hash (``leaf``)."""
    lines = documents.select(document_key().alias("document"), "text").select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    leaf_hash = xxhash64(size("tokens"), _mask_tokens(F.slice("tokens", 1, depth)))
    non_blank_lines = lines.filter(col("line").rlike(r"\S"))
    return non_blank_lines.withColumn("tokens", _tokenize_line()).withColumn(
        "leaf", leaf_hash
    )


def _build_line_metadata(documents: DataFrame, rule: TemplateRule) -> DataFrame:
    """Stage per-line metadata without the text. Only long lines get a ``hash`` of their tokens."""
    normalized = array_join("tokens", " ")
    is_long = (size("tokens") >= rule.long_tokens) | (
        length(normalized) >= rule.long_chars
    )
    line_hash = when(is_long, xxhash64(normalized)).alias("hash")
    return stage(
        _explode_lines(documents, rule.depth).select(
            "document", "line_no", "leaf", line_hash
        )
    )


def _find_candidate_lines(
    documents: DataFrame, line_metadata: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return the lines in leaves that are large enough to contain a recurring template."""
    lines = _explode_lines(documents, rule.depth).drop("tokens")
    large_leaves = (
        line_metadata.groupBy("leaf").count().filter(col("count") >= rule.min_documents)
    )
    candidates = join_lookup(lines, large_leaves.select("leaf"), ["leaf"], "left_semi")
    tokens = col("tokens")
    is_mostly_numeric = 3 * regexp_count("line", lit(_TOKEN_WITH_DIGIT)) > 2 * size(
        tokens
    )
    pattern = when(is_mostly_numeric, array_join(tokens, " ")).otherwise(
        _mask_tokens(tokens)
    )
    masked_lines = candidates.withColumn("tokens", _tokenize_line()).select(
        "document", "line_no", "leaf", pattern.alias("wording")
    )
    return stage(masked_lines.withColumn("wording_id", _identity("wording")))


def _identity(text_col: str) -> Column:
    """Build a join key for a text column. Including the leaf hash makes collisions negligible."""
    return struct("leaf", xxhash64(text_col).alias("hash"))


def _generalize_tokens(rule: TemplateRule) -> Column:
    """Build a template from ``tokens`` and their ``support``, or null if too few are frequent."""
    literal_support = F.filter("support", lambda _, i: col("tokens")[i] != WILDCARD)
    num_constant = greatest(
        ceil(size(literal_support) * rule.similarity - 1e-9), lit(1)
    ).cast("int")
    min_support = coalesce(
        try_element_at(sort_array(literal_support, False), num_constant), lit(1)
    )
    cutoffs = array_repeat(min_support, size("tokens"))
    is_constant = zip_with(
        "support", cutoffs, lambda support, cutoff: 2 * support > cutoff
    )
    fields = zip_with(
        "tokens", is_constant, lambda token, keep: when(keep, token).otherwise(WILDCARD)
    )
    return when(min_support > 0, array_join(fields, " "))


def _mine_templates(candidates: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return the ``template`` and ``template_id`` for each ``wording_id`` that has a template."""
    pattern_counts = candidates.groupBy("wording_id", "leaf", "wording").count()
    # Every token row carries this surrogate key, which is smaller than wording_id. Staging keeps
    # the generated values stable.
    patterns = stage(pattern_counts.withColumn("number", monotonically_increasing_id()))
    tokens = split("wording", " ")
    fields = patterns.select("*", posexplode(tokens).alias("place", "token")).select(
        "number", "count", "place", xxhash64("leaf", "place", "token").alias("field")
    )
    frequent_fields = (
        fields.groupBy("field")
        .agg(F.sum("count").alias("lines"))
        .filter(col("lines") >= rule.min_documents)
    )
    pattern_support = (
        join_lookup(fields.drop("count"), frequent_fields, ["field"])
        .groupBy("number")
        .agg(collect_list(struct("place", "lines")).alias("found"))
    )
    # Most fields are rare, so fill them in with zero support instead of shuffling them back.
    rare_positions = array_except(sequence(lit(0), size("tokens") - 1), "found.place")
    zero_support = transform(
        rare_positions, lambda i: struct(i.alias("place"), lit(0).alias("lines"))
    )
    # Drop nulls with explode: a filter would be pushed into the join and re-split `wording` for
    # every token.
    non_null_template = explode(array_compact(array(_generalize_tokens(rule))))
    return (
        patterns.join(pattern_support, "number")
        .withColumn("tokens", tokens)
        .withColumn("support", sort_array(concat("found", zero_support))["lines"])
        .select("wording_id", "leaf", non_null_template.alias("template"))
        .select("wording_id", "template", _identity("template").alias("template_id"))
    )


def _find_verbatim_duplicates(
    line_metadata: DataFrame, originals: DataFrame | None
) -> DataFrame:
    """Return the long lines that occur more than once, treating each as its own template.

    ``owner`` is the hash of the text that an occurrence is attributed to.
    """
    lines = line_metadata.filter(isnotnull("hash"))
    hot_keys = lines.groupBy("hash").count().filter(col("count") > BLOCK_ROWS)
    # Count identical lines in one partition. Hot keys are already counted, so salt them to avoid skew.
    salted_window = Window.partitionBy(
        "hash", when(isnotnull("count"), xxhash64("document"))
    )
    count = coalesce("count", F.count("*").over(salted_window))
    lines = (
        join_lookup(lines, hot_keys, ["hash"], "left")
        .withColumn("count", count)
        .filter("count > 1")
    )
    owner_hash = col("document.text_hash")
    if originals is not None:
        lines = lines.join(originals, "document", "left")
        owner_hash = coalesce("original", owner_hash)
    return lines.withColumns(
        {"template_id": struct("leaf", "hash"), "owner": owner_hash}
    )


def _find_lines_to_drop(
    documents: DataFrame, rule: TemplateRule, originals: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the lines to drop with their ``template_id``, and the :func:`_mine_templates` result.

    A line appears twice if its template recurs and it is also an exact duplicate (``is_verbatim``)
    of a line in another text.
    """
    line_metadata = _build_line_metadata(documents, rule)
    candidates = _find_candidate_lines(documents, line_metadata, rule)
    templates = stage(_mine_templates(candidates, rule))
    lines = join_lookup(
        candidates.drop("leaf", "wording"), templates.drop("template"), ["wording_id"]
    )
    lines = lines.withColumns(
        {"owner": col("document.text_hash"), "is_verbatim": lit(False)}
    )
    duplicates = _find_verbatim_duplicates(line_metadata, originals).withColumn(
        "is_verbatim", lit(True)
    )
    keys = ["template_id", "is_verbatim"]
    columns = ["document", "line_no", "owner", *keys]
    lines = stage(lines.select(columns).union(duplicates.select(columns)))
    min_documents = when(col("is_verbatim"), 2).otherwise(rule.min_documents)
    recurring_templates = (
        lines.groupBy(*keys, "owner")
        .agg(struct(F.min("document.doc_id").alias("doc_id"), "owner").alias("first"))
        .groupBy(keys)
        .agg(F.count("*").alias("documents"), min_document_key("first").alias("first"))
        .filter(col("documents") >= min_documents)
    )
    lines_to_drop = join_lookup(lines, recurring_templates, keys)
    if rule.keep_first:
        lines_to_drop = lines_to_drop.filter(col("owner") != col("first.owner"))
    return lines_to_drop.drop("first", "owner"), templates


def find_recurring_lines(
    documents: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return ``document``, ``line_no``, ``documents`` and ``template`` for each recurring line.

    The ``documents`` column counts the distinct texts that contain the template. Duplicate texts
    count once, since dropping their lines would leave no copy for deduplication to keep. A long
    line that only recurs verbatim is its own template.
    """
    lines, templates = _find_lines_to_drop(documents, rule)
    join_keys = ["document", "line_no"]
    template_texts = templates.drop("wording_id").distinct()
    template_matches = join_lookup(
        lines.filter(~col("is_verbatim")), template_texts, ["template_id"]
    )
    duplicates = (
        lines.filter("is_verbatim")
        .join(template_matches, join_keys, "left_anti")
        .distinct()
    )
    line_texts = _explode_lines(documents, rule.depth).withColumn(
        "template", array_join("tokens", " ")
    )
    columns = [*join_keys, "documents", "template"]
    return template_matches.select(columns).union(
        line_texts.join(duplicates, join_keys).select(columns)
    )


def drop_recurring_lines(
    documents: DataFrame,
    rule: TemplateRule = TemplateRule(),
    *,
    count_as: str | None = None,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Remove lines found by :func:`find_recurring_lines` from ``text``, keeping all rows and columns.

    Text is split on line feeds. The remaining lines, including blank ones, keep their content and
    order. A null text stays null, and a text that is all boilerplate becomes empty. ``count_as``
    names a column for the number of dropped lines. The texts are shuffled once, by document.

    ``originals`` maps unique ``document`` keys to the text hash of their ``original``. When long
    lines are compared verbatim, a mapped document counts as a duplicate of that text.
    """
    lines_to_drop, _ = _find_lines_to_drop(documents, rule, originals)
    decisions = stage(
        lines_to_drop.groupBy("document").agg(collect_set("line_no").alias("decision"))
    )
    joined, dropped_col = join_decisions(documents, decisions)

    lines_col = f"{dropped_col}_lines"
    joined = joined.withColumn(
        lines_col, when(isnotnull(dropped_col), split("text", "\n"))
    )
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    cleaned_text = array_join(
        transform(retained_indices, lambda i: col(lines_col)[i]), "\n"
    )
    updates = {"text": when(isnull(dropped_col), col("text")).otherwise(cleaned_text)}
    if count_as:
        updates[count_as] = coalesce(array_size(dropped_col), lit(0))
    return joined.withColumns(updates).drop(dropped_col, lines_col)
