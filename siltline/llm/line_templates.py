"""Template-based boilerplate line removal using only DataFrame functions.

Lines are grouped with a fixed-depth parse tree, as in log parsing (He et al., "Drain", 2017): first by token
count, then by leading tokens. Within a leaf, a line's most frequent fields form its template and the rest are
variables. Templates are derived from counts, so the result does not depend on line order. A line with a rare
template is also compared with the recurring templates, since its variables may be in different positions.

Lines are hashed up front, and only the hashes are grouped, using partial aggregation and salted joins. Document
text is shuffled once, to join it with the line numbers to drop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from siltline.frames import materialize
from siltline.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    join_document_results,
    unpack_row_columns,
)
from siltline.llm.scratch import Materializer, scratch_tables
from siltline.operators.skew import skew_aware_lookup

# Tokens with a digit, at sign or slash (numbers, dates, addresses and paths) are masked as variables up front.
_VARIABLE_SIGN = "0-9@/"
_VARIABLE_TOKEN = rf"(?<!\S)[^\s{_VARIABLE_SIGN}]*+[{_VARIABLE_SIGN}]\S*+"
_LINE_KEY = (*DOCUMENT_KEY, "line_no")


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into templates and classifying templates as boilerplate.

    Attributes:
        min_documents: Minimum number of documents a template must appear in to count as recurring.
        leading_tokens: Number of leading tokens used as parse tree levels below the token count.
        constant_percent: Minimum percentage of a line's tokens that must be constants in its template.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    constant_percent: int = 80


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), *, keep_first: bool = False
) -> DataFrame:
    """Remove lines that match a recurring template from `text` and count them in `n_dropped_lines`.

    A line also matches a recurring template if `constant_percent` of its tokens match either the tokens shared by
    all of the template's lines, or one of those lines that itself recurs when rare tokens are ignored.

    With `keep_first`, each template's lines are kept in the lowest `doc_id` that contains them, so heavily
    duplicated text is not removed entirely.

    Returns one row per input row. Null texts and blank lines are preserved, and a text becomes empty if all its
    lines are dropped. Rows with the same id count as one document; rows with a null id are cleaned but not counted.
    """
    dropped_line_nos = col("dropped")

    def remove_dropped_lines(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), dropped_line_nos
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the split to a lambda argument so it is evaluated once, even if Spark inlines the expression in a filter.
    cleaned_text = transform(array(split("row.text", "\n")), remove_dropped_lines)[0]
    text = when(dropped_line_nos.isNull(), col("row.text")).otherwise(cleaned_text)
    joined_df = join_document_results(docs, _lines_to_drop(docs, rules, keep_first))
    return joined_df.select(
        unpack_row_columns(
            docs.columns,
            text=text,
            n_dropped_lines=coalesce(array_size(dropped_line_nos), lit(0)),
        )
    )


def _lines_to_drop(
    docs: DataFrame, rules: TemplateRules, keep_first: bool
) -> DataFrame:
    """Return one row per affected document, with the line numbers to remove in `dropped`."""
    has_min_support = col("support") >= rules.min_documents
    with scratch_tables(docs.sparkSession, "line-templates") as store:
        lines = store(_parse_lines(docs, rules))
        leaves = (
            lines.groupBy("leaf")
            .agg(count("*").alias("support"))
            .where(has_min_support)
        )
        shape = xxhash64("leaf", "fields").alias("shape")
        candidate_lines = store(
            skew_aware_lookup(lines, leaves, "leaf", row_id=_LINE_KEY)
            .where(has_min_support)
            .select(*lines.columns, shape)
        )

        shapes = store(
            candidate_lines.groupBy("shape", "leaf", "fields").agg(
                count_distinct("doc_id").alias("documents")
            )
        )
        shapes = store(_assign_templates(shapes, rules, store))
        matched_lines = skew_aware_lookup(
            candidate_lines.select(*_LINE_KEY, "shape"),
            shapes.drop("needed", "cells"),
            "shape",
            row_id=_LINE_KEY,
        )
        matched_lines = store(
            matched_lines.where(col("template").isNotNull()).drop("shape")
        )

        aggregations = [
            count_distinct("doc_id").alias("documents"),
            F.min("doc_id").alias("first_id"),
        ]
        cores = store(
            shapes.drop("shape")
            .distinct()
            .join(matched_lines.groupBy("core").agg(*aggregations), "core")
        )
        # Materialize the templates: Spark could neither broadcast nor split them if joined directly from the aggregate.
        templates = store(
            matched_lines.groupBy("template")
            .agg(count_distinct("doc_id").alias("support"))
            .where(has_min_support)
        )
        cores = store(skew_aware_lookup(cores, templates, "template", row_id=["core"]))
        matched_cores = cores.where(has_min_support)
        unmatched_cores = cores.where(col("support").isNull())
        variants = _match_template_variants(
            unmatched_cores,
            store(_build_template_patterns(matched_cores, rules, store)),
            store,
        )
        core_templates = store(
            matched_cores.select(variants.columns).unionByName(variants)
        )

        first_doc_ids = store(
            core_templates.groupBy("template").agg(F.min("first_id").alias("first_id"))
        )
        core_templates = store(
            skew_aware_lookup(
                core_templates.drop("first_id"),
                first_doc_ids,
                "template",
                row_id=["core"],
            )
        )
        recurring_lines = skew_aware_lookup(
            matched_lines.drop("template"), core_templates, "core", row_id=_LINE_KEY
        ).dropna(subset="template")
        if keep_first:
            recurring_lines = recurring_lines.where(
                ~col("doc_id").eqNullSafe(col("first_id"))
            )
        return materialize(
            recurring_lines.groupBy(*DOCUMENT_KEY).agg(
                collect_set("line_no").alias("dropped")
            ),
            "lines",
        )


def _parse_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the parse tree `leaf` and token hashes (`fields`) of each non-blank line."""
    line = col("line")
    masked = col("masked")
    tokens = col("tokens")
    keyed_docs = docs.select(*document_key(), "text")
    lines = keyed_docs.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(line.rlike(r"\S")).withColumn(
        "masked",
        when(
            line.rlike(f"[{_VARIABLE_SIGN}]"),
            regexp_replace(line, _VARIABLE_TOKEN, "<*>"),
        ),
    )
    # A line containing only variables, such as a row of numbers, is data, so compare it unmasked.
    normalised_line = when(masked.rlike(r"\p{L}"), masked).otherwise(line)
    lines = lines.withColumn(
        "tokens", regexp_extract_all(normalised_line, lit(r"\S+"), 0)
    )

    leaf = xxhash64(size(tokens), F.slice(tokens, 1, rules.leading_tokens))
    fields = transform(tokens, lambda token: F.hash(token))
    return lines.select(*_LINE_KEY, leaf.alias("leaf"), fields.alias("fields"))


def _assign_templates(
    shapes: DataFrame, rules: TemplateRules, store: Materializer
) -> DataFrame:
    """Assign a `template` to each distinct line (`shape`) that could match a recurring template.

    A cell is a hash of (leaf, position, field), and cells are sorted by descending document support. A template's
    constants are the line's top cells: the number `needed` to reach `constant_percent`, plus any ties. Only
    recurring `cells` can match a template, so lines that differ only in rare cells share the same `core`.
    """
    min_constants = (
        ceil(size("fields").cast("bigint") * rules.constant_percent / 100)
        .cast("int")
        .alias("needed")
    )
    cells = shapes.select(
        "shape",
        "leaf",
        "documents",
        min_constants,
        posexplode("fields").alias("place", "field"),
    )
    cells = cells.select(
        "shape", "documents", "needed", xxhash64("leaf", "place", "field").alias("cell")
    )
    has_min_support = col("support") >= rules.min_documents
    cell_support = store(
        cells.groupBy("cell")
        .agg(F.sum("documents").alias("support"))
        .where(has_min_support)
    )
    frequent_cells = skew_aware_lookup(
        cells, cell_support, "cell", row_id=["shape"]
    ).where(has_min_support)

    ranked_cells = sort_array(collect_list(struct("support", "cell")), asc=False).alias(
        "ranked"
    )
    lines = (
        frequent_cells.groupBy("shape", "needed")
        .agg(ranked_cells)
        .where(size("ranked") >= col("needed"))
    )
    support_cutoff = element_at("ranked", col("needed"))["support"]
    constant_cells = F.filter(
        "ranked", lambda entry: entry["support"] >= support_cutoff
    )
    hashes = [
        xxhash64(constant_cells["cell"]).alias("template"),
        xxhash64("ranked.cell").alias("core"),
    ]
    return lines.select("shape", "needed", col("ranked.cell").alias("cells"), *hashes)


def _build_template_patterns(
    cores: DataFrame, rules: TemplateRules, store: Materializer
) -> DataFrame:
    """Build the patterns for each recurring `template`, with `constants` in the same order as `cells`.

    Each template gets one `pattern` of the cells shared by all its lines, which may exceed the required minimum.
    Each core that recurs on its own also becomes a pattern.
    """
    core_counts = store(cores.groupBy("template").agg(count("*").alias("members")))
    cells = skew_aware_lookup(cores, core_counts, "template", row_id=["core"])
    cells = cells.select(
        "template", "needed", "members", posexplode("cells").alias("rank", "cell")
    )
    aggregations = [count("*").alias("holders"), F.min("rank").alias("rank")]
    shared_cells = (
        cells.groupBy("template", "needed", "members", "cell")
        .agg(*aggregations)
        .where("holders = members")
    )
    sorted_cells = sort_array(collect_list(struct("rank", "cell")))["cell"]
    shared_patterns = shared_cells.groupBy("template", "needed").agg(
        sorted_cells.alias("constants")
    )

    core_patterns = cores.where(
        col("documents") >= rules.min_documents
    ).withColumnRenamed("cells", "constants")
    patterns = shared_patterns.unionByName(
        core_patterns.select(shared_patterns.columns)
    ).distinct()
    length = size("constants").alias("length")
    return patterns.withColumn(
        "pattern", struct(length, xxhash64("template", "constants").alias("hash"))
    )


def _match_template_variants(
    cores: DataFrame, patterns: DataFrame, store: Materializer
) -> DataFrame:
    """Return each matching `core`, its `first_id` and the `template` of the longest pattern sharing `needed` cells.

    Candidates come from prefix filtering (Chaudhuri et al., 2006): two identically ordered lists with that much
    overlap must share a cell at or after position `needed`. Joining on these rarest cells therefore misses no
    match. Candidate pairs are then verified against the full lists.

    A core is compared with all its candidates only if the longest one does not match. Otherwise, the number of
    pairs would grow quadratically with the size of a near-duplicate cluster.
    """
    longest_pattern = F.max("pattern").alias("pattern")

    def explode_rarest_cells(cells_col: str) -> Column:
        return explode(F.slice(cells_col, col("needed"), size(cells_col))).alias("cell")

    def find_candidate_pairs(df: DataFrame, index: DataFrame) -> DataFrame:
        pairs = skew_aware_lookup(
            df.select("core", explode_rarest_cells("cells")),
            index,
            "cell",
            row_id=["core"],
        )
        return pairs.where(col("pattern").isNotNull()).select("core", "pattern")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = skew_aware_lookup(store(pairs), patterns, "pattern", row_id=["core"])
        pairs = skew_aware_lookup(
            pairs, cores.select("core", "first_id", "cells"), "core", row_id=["pattern"]
        )
        is_match = size(array_intersect("cells", "constants")) >= col("needed")
        return pairs.withColumn("agrees", is_match).drop("constants")

    index = store(patterns.select("pattern", explode_rarest_cells("constants")))
    initial_pairs = store(
        verify_pairs(
            find_candidate_pairs(
                cores, store(index.groupBy("cell").agg(longest_pattern))
            )
            .groupBy("core")
            .agg(longest_pattern)
        )
    )
    fallback_pairs = verify_pairs(
        find_candidate_pairs(initial_pairs.where(~col("agrees")), index).distinct()
    )
    matched_pairs = initial_pairs.unionByName(fallback_pairs).where("agrees")
    return matched_pairs.groupBy("core", "first_id").agg(
        max_by("template", "pattern").alias("template")
    )
