"""Test template-based line deduplication. All texts and log lines are synthetic."""

import random
import re
from collections import Counter, defaultdict

from siltline.llm import queries
from siltline.llm.line_templates import TemplateRules, drop_recurring_lines
from tests.comparing import assert_rows, create_df
from tests.llm.helpers import (
    random_text,
    create_texts_df,
    with_conflicting_columns,
    words,
)


def reference_remove_templates(texts, rules=TemplateRules()):
    def parse_cells(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = ["<*>" if re.search("[0-9@/]", token) else token for token in tokens]
        tokens = masked if any(map(str.isalpha, "".join(masked))) else tokens
        group_key = (len(tokens), *tokens[: rules.leading_tokens])
        return tuple(
            (group_key, position, token) for position, token in enumerate(tokens)
        )

    parsed = {
        doc_id: [(line, parse_cells(line)) for line in text.split("\n")]
        for doc_id, text in texts.items()
    }
    support = Counter(
        cell
        for lines in parsed.values()
        for cells in {cells for _, cells in lines}
        for cell in cells
    )

    def extract_template(cells):
        min_constants = -(-len(cells) * rules.constant_percent // 100)
        min_support = sorted(support[cell] for cell in cells)[-min_constants]
        return tuple(cell for cell in cells if support[cell] >= min_support)

    doc_ids_by_line = defaultdict(set)
    clusters = defaultdict(set)
    for doc_id, lines in parsed.items():
        for cells in filter(None, (cells for _, cells in lines)):
            doc_ids_by_line[cells].add(doc_id)
            clusters["template", extract_template(cells)].add(cells)
            clusters[
                "core",
                tuple(cell for cell in cells if support[cell] >= rules.min_documents),
            ].add(cells)
    patterns = defaultdict(list)
    for first, *rest in clusters.values():
        if (
            len(doc_ids_by_line[first].union(*map(doc_ids_by_line.get, rest)))
            >= rules.min_documents
        ):
            patterns[first[0]].append(set(first).intersection(*rest))

    def is_recurring(cells):
        match_counts = (
            len(pattern.intersection(cells)) for pattern in patterns[cells[0]]
        )
        return 100 * max(match_counts, default=0) >= rules.constant_percent * len(cells)

    for doc_id, lines in parsed.items():
        retained_lines = [
            line for line, cells in lines if not cells or not is_recurring(cells)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


def replace_tokens(tokens, positions, replacement):
    return " ".join(
        replacement if position in positions else token
        for position, token in enumerate(tokens)
    )


def test_removes_boilerplate_with_variable_fields_and_keeps_prose(
    spark, always_probe, jvm_only
):
    rng, texts, expected = random.Random(5), [], []
    for doc_id, name in enumerate(words(rng, 30)):
        body = [
            f"It is {random_text(rng, 6)}",
            "",
            f"{doc_id} {doc_id + 1} 7",
            *["Only four say this"] * (doc_id < 4),
        ]
        boilerplate = [
            f"Posted by {name} on 2025-03-{doc_id:02d}",
            f"Served from {'abc'[doc_id % 3]} to {'vwxyz'[doc_id % 5]} by the nearest edge cache",
            "Accept  all cookies\r" if doc_id % 2 else "Accept all cookies",
            f"user{doc_id}@example.com wrote in /threads/{name}",
        ]
        texts.append("\n".join([boilerplate[0], *body, *boilerplate[1:]]))
        expected.append((doc_id, "\n".join(body), 4))
    assert_rows(drop_recurring_lines(create_texts_df(spark, texts)), expected)


def test_long_lines_match_by_constant_token_ratio_regardless_of_variable_positions(
    spark,
):
    rng = random.Random(6)
    templates = [
        (words(rng, 100), positions)
        for positions in ([10, 35, 60, 85], range(4, 100, 5), range(4, 88, 4))
    ]
    lines = [
        [replace_tokens(tokens, positions, name) for tokens, positions in templates]
        for name in "vwxyz"
    ]
    cleaned_df = drop_recurring_lines(create_texts_df(spark, map("\n".join, lines)))
    assert_rows(
        cleaned_df,
        [(doc_id, too_variable, 2) for doc_id, (*_, too_variable) in enumerate(lines)],
    )


def test_removes_recurring_line_variants_regardless_of_variable_positions(
    spark, always_probe, jvm_only
):
    tokens = words(random.Random(7), 10)
    variants = [replace_tokens(tokens, [pos], "v") for pos in range(2, 10)] + [
        replace_tokens(tokens, [3, 8], "w")
    ]
    dissimilar = replace_tokens(tokens, [3, 5, 8], "w")
    docs = create_texts_df(spark, [dissimilar, *variants, *[" ".join(tokens)] * 5])
    emptied_rows = [(doc_id, "", 1) for doc_id in range(2, 15)]
    assert_rows(
        drop_recurring_lines(docs), [(0, dissimilar, 0), (1, "", 1), *emptied_rows]
    )
    assert_rows(
        drop_recurring_lines(docs, keep_first=True),
        [(0, dissimilar, 0), (1, variants[0], 0), *emptied_rows],
    )


def test_removes_template_variants_without_exact_duplicates(spark):
    tokens = words(random.Random(8), 10)
    template_lines = [replace_tokens(tokens, [9], name) for name in "abcde"]
    variants = [
        replace_tokens(tokens, [pos, 9], name)
        for pos, name in zip([2, 2, 3, 4, 5], "vwxyz")
    ]
    assert_rows(
        drop_recurring_lines(create_texts_df(spark, template_lines + variants)),
        [(n, "", 1) for n in range(10)],
    )


def test_tries_other_patterns_when_longest_does_not_match(spark):
    short = "a b c d e f g h i j"
    long = "a b c d e f g x y z"
    texts = [replace_tokens(short.split(), [9], name) for name in "klmno"] + [long] * 5
    texts += ["a b p q r s t h i u"] * 6 + ["a b c d e f v h i w"]
    assert_rows(
        drop_recurring_lines(create_texts_df(spark, texts)),
        [(n, "", 1) for n in range(17)],
    )


def test_keep_first_preserves_first_document_and_handles_edge_case_rows(spark):
    long_lines = [
        f"{a} {b}"
        for a, b in zip(*(words(random.Random(seed), 20_000) for seed in (1, 2)))
    ]
    long_text = "\nmenu\n".join(long_lines)
    rows = [
        (7, "menu\nseven"),
        (3, "menu\nthree\nmenu"),
        (None, "menu\nnobody"),
        (4, None),
        (5, ""),
        (6, "menu"),
    ]
    rows += [(8, "twice\nmenu")] * 3 + [(8, "menu\nsame id"), (9, long_text)]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows),
        "row lines dropped text_hash",
    )
    cleaned_df = drop_recurring_lines(
        docs, TemplateRules(min_documents=3), keep_first=True
    )

    expected = [
        (7, "seven", 1),
        (*rows[1], 0),
        (None, "nobody", 1),
        (4, None, 0),
        (5, "", 0),
        (6, "", 1),
    ]
    expected += [(8, "twice", 1)] * 3 + [
        (8, "same id", 1),
        (9, "\n".join(long_lines), 19_999),
    ]
    assert_rows(
        cleaned_df,
        [(*row, "extra") for row in expected],
        "doc_id",
        "text",
        "n_dropped_lines",
        "dropped",
    )
    assert cleaned_df.where("text != ''").count() == 8
    assert cleaned_df.columns == [*docs.columns, "n_dropped_lines"]


def test_empty_input_returns_no_rows(spark):
    assert_rows(drop_recurring_lines(create_texts_df(spark, [])), [])


def test_corpus_line_deduplication_matches_reference(spark, corpus, corpus_documents):
    expected = list(
        reference_remove_templates(
            {row["doc_id"]: row["text"] for row in corpus_documents}
        )
    )
    assert sum(dropped for *_, dropped in expected) > 100
    assert_rows(queries.template_line_dedup(spark, corpus), expected)
