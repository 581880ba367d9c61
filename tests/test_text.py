"""Markup removal, entity decoding and tokens."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagtide.functions.text import TermRules, normalize_title, strip_html, tokenize

# Synonym rules and a few stop words, made up for the test.
RULES = TermRules(
    synonyms={"add-in": "addin", "add-ins": "addin", "addins": "addin", "installed": "install",
              "installing": "install", "mail.mailitem": "mailitem", "js": "javascript",
              "suite.js": "javascript"},
    stop_words=frozenset({"this", "that", "with"}))


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr.alias("o")).first()["o"]


def test_strip_html_removes_blocks_tags_and_decodes_once(spark):
    html = ('<p>a &amp;lt; b</p><script>var s = "</p>";</script><style>p{}</style>'
            '<!-- note --><a href="x">link</a> &#39;q&#39; &quot;z&quot; 3 < 4')
    assert _one(spark, strip_html("t"), html) == "a &lt; blink 'q' \"z\" 3 < 4"


def test_strip_html_keeps_white_space_and_case(spark):
    assert _one(spark, strip_html("t"), "  Hello <b>World</b> \n") == "  Hello World \n"


def test_tokens_follow_the_rules(spark):
    cases = {
        "Add-in doesn't load: error 0x800A03EC.": ["addin", "does", "load", "error", "0x800a03ec"],
        "Installing Suite.js add-ins (JS) in 2019": ["install", "javascript", "addin"],
        "Mail.MailItem width=100 is NULL?": ["mailitem", "null"],
        "This works with that": ["works"],
        "": [],
        "1234 5678": [],
        "Café menu items...": ["café", "menu", "items"],
        "&quot;Quoted&quot; title isn&#39;t here": ["quoted", "title", "here"],
    }
    for text, expected in cases.items():
        assert _one(spark, tokenize("t", RULES), text) == expected, text


def test_tokens_keep_order_and_repeats(spark):
    assert _one(spark, tokenize("t", TermRules.empty()), "cell cell value cell") == \
        ["cell", "cell", "value", "cell"]


def test_short_synonym_never_fires_because_length_comes_first(spark):
    assert _one(spark, tokenize("t", RULES), "js only") == ["only"]


def test_normalize_title(spark):
    assert _one(spark, normalize_title("t"), "  Hello  &amp;  WORLD ") == "hello & world"


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(tokenize("t", RULES).alias("o")).first()["o"] is None
    assert df.select(F.coalesce(strip_html("t"), F.lit("x")).alias("o")).first()["o"] == "x"
