"""Test PII detection against reference patterns and on obfuscated text. All PII is synthetic."""

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.deobfuscation import Deobfuscator
from tallyhouse.llm.personal_data import detect_pii, redact_pii, find_spans
from tests.comparing import assert_same_rows
from tests.llm.by_hand import reference_pii_spans
from tests.llm.texts import documents, make_edge_case_rows

DEOBFUSCATOR = Deobfuscator()
FRAGMENTS = [
    *"a_@.+- (0１🙂\u200b",
    "a@b.c",
    "1.2",
    "256",
    "4111",
    "4111111111111111",
    " dot ",
    "…",
]
OBFUSCATED_PII_CASES = [
    ("email", "jo [at] example [dot] org"),
    ("email", "jo(AT)example.org"),
    ("email", "jo at example[.]org"),
    ("email", "jo dot smith at example dot org"),
    ("email", "jо＠exa\u200bmple．org"),
    ("email", "jo at mail.example dot org"),
    ("email", "jo at mail dot example.org"),
    ("email", "jo  at  example  dot  co  dot  uk"),
    ("email", "jo_at_example_dot_org"),
    ("email", "jo @ example . org"),
    ("email", "&#106;o&#x40;example&period;org"),
    ("email", "jo%40example.org"),
    ("email", "jo (at) example (punkt) de"),
    ("email", "jo arobase example point fr"),
    ("email", "jo [arroba] example [punto] es"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "192[.]0[.]2[.]1"),
    ("card", "４１１１ 𝟙𝟙𝟙𝟙 ١١١١ 1111"),
    ("card", "four one one one 1111 1111 eins eins uno un"),
    ("phone", "plus one five five five 010 nine nine nine nine"),
]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_spans(text, DEOBFUSCATOR)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


def test_prefilter_has_no_false_negatives(spark):
    at_signs = ["@", " @ ", " at ", " AT ", "[at]", " ( at ) ", "{@}", "＠"]
    at_signs += ["_at_", " arroba ", "(arobase)", "&commat;", "%40"]
    dots = [".", " dot ", " DOT ", "[.]", " ( . ) ", "<dot>", "。"]
    dots += ["_dot_", " . ", " point ", "(Punkt)", "&period;", "[&period;]"]
    texts = [f"jo{at}example{dot}org" for at, dot in product(at_signs, dots)]
    texts += [
        dot.join([digit] * 4) for dot, digit in product(dots, ["Fünf", "zéro", "²"])
    ]
    actual = detect_pii(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [row.spans for row in actual] == [
        find_spans(text, DEOBFUSCATOR) for text in texts
    ]


def test_obfuscated_pii_spans_use_original_text_offsets(spark):
    cases = [
        (prefix, *case)
        for prefix in ("", "🙂 ﬁrst… \u200btwo: ")
        for case in OBFUSCATED_PII_CASES
    ]
    docs = documents(
        spark, enumerate(f"{prefix}{text}, end" for prefix, _, text in cases)
    )
    for row in detect_pii(docs).collect():
        prefix, kind, text = cases[row.doc_id]
        assert row.spans == [(kind, len(prefix), len(prefix + text), True)]
    expected = [
        (n, f"{case[0]}[{case[1].upper()}], end") for n, case in enumerate(cases)
    ]
    assert_same_rows(redact_pii(docs), expected)


def test_edge_case_long_and_near_miss_texts_are_unchanged(spark):
    near_misses = [
        "Read more at example.org, at one or at two.",
        "1.2.3.256",
        "4111111111111112",
    ]
    long_texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "9" * 9_000 + ".1.1.1",
        " " * 300_000 + "1",
    ]
    rows = make_edge_case_rows() + list(enumerate(near_misses + long_texts, 100))
    docs = documents(spark, rows).withColumn("spans", lit("x"))
    assert_same_rows(detect_pii(docs), [(*row, []) for row in rows])
    assert_same_rows(redact_pii(docs), [(*row, "x") for row in rows])
    assert detect_pii(documents(spark, [])).collect() == []


def test_email_like_prose_has_no_false_positives():
    sentences = [
        "We met at the dot com boom.",
        "They are good at computing dot products.",
        "It stopped at some point in 1999, at one point de facto for good.",
        "Open look_at_me.txt at home . It is 100%40 lines long.",
    ]
    assert [text for text in sentences if find_spans(text, DEOBFUSCATOR)] == []


def test_redaction_merges_overlapping_spans(spark):
    docs = documents(spark, [(1, "a +192.0.2.100 b 10.0.0.1@example.org c")])
    assert redact_pii(docs).first().text == "a [PHONE] b [EMAIL] c"
