"""Markup removal and word tokens for question titles and bodies.

Everything here is a Spark column expression (regular expressions, higher-order
array functions and a JVM-side entity decoder), so text is processed where it
is stored, with no Python worker in the loop.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from html.entities import html5, name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements removed with their content, then any remaining tag: "<" or "</"
# followed by a letter or "!", through the next ">".
BLOCK_PATTERN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
TAG_PATTERN = r"</?[A-Za-z!][^>]*>"

# A token is a maximal run of characters that are neither white space
# (including Unicode spaces such as the no-break space) nor one of these
# separators: , ; : @ # $ % & ? ! ( ) [ ] { } < > " ' ` *
TOKEN_PATTERN = r"[^\s\p{Z}\x{85},;:@#$%&?!()\[\]{}<>\"'`*]+"

# "n't" ending a word is replaced by a space before splitting.
NEGATION_PATTERN = r"n't\b"

MIN_TOKEN_LENGTH = 4

# Numeric references beyond the last Unicode code point, decimal and hexadecimal.
OUT_OF_RANGE = (r"&#(?:0*(?:[1-9]\d{7,}|[2-9]\d{6}|1[2-9]\d{5}|11[2-9]\d{4}|111[5-9]\d{3}|1114[2-9]\d{2}"
                r"|11141[2-9]\d|111411[2-9])|[xX]0*(?:[1-9a-fA-F][0-9a-fA-F]{6,}|[2-9a-fA-F][0-9a-fA-F]{5}"
                r"|1[1-9a-fA-F][0-9a-fA-F]{4}));")


# Names that mean the same in HTML 4 and 5.
OLDER_NAMES = sorted(n for n, code in name2codepoint.items() if html5[f"{n};"] == chr(code))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _newer_names_as_numbers(text: Column) -> Column:
    """Turn the names that came with HTML 5 into numeric references, which the decoder of
    HTML 4 names understands.  Every "&" starts a piece of its own, so none is decoded twice."""
    numbers = {name[:-1]: "".join(f"&#{ord(c)};" for c in chars) for name, chars in html5.items()
               if name.endswith(";") and name[:-1] not in OLDER_NAMES}
    table = F.from_json(F.lit(json.dumps(numbers)), "map<string,string>")

    def renamed(piece: Column) -> Column:
        name = F.regexp_extract(piece, "^&([A-Za-z][A-Za-z0-9]*);", 1)
        rest = F.substr(piece, F.length(name) + 3)
        return F.when((name == "") | name.isin(OLDER_NAMES), piece).otherwise(
            F.coalesce(F.concat(F.try_element_at(table, name), rest), piece))

    return F.array_join(F.transform(F.split(text, "(?=&)"), renamed), "")


def decode_entities(text) -> Column:
    """Decode named and numeric HTML entities in one pass ("&amp;lt;" -> "&lt;").
    A number that is no code point becomes the replacement character."""
    col = _col(text)
    known = F.regexp_replace(_newer_names_as_numbers(col), OUT_OF_RANGE, "&#65533;")
    decoded = F.call_function(
        "reflect", F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), known)
    return F.when(col.contains("&"), decoded).otherwise(col)


def remove_markup(text) -> Column:
    """Drop script and style elements and comments with their content, then tags."""
    without_blocks = F.regexp_replace(_col(text), BLOCK_PATTERN, "")
    return F.regexp_replace(without_blocks, TAG_PATTERN, "")


def strip_html(text) -> Column:
    """Plain text: markup removed, entities decoded, nothing else changed."""
    return decode_entities(remove_markup(text))


def raw_tokens(text) -> Column:
    """Lower-cased word tokens with trailing dots stripped, before any filtering."""
    lowered = F.lower(strip_html(text))
    spaced = F.regexp_replace(lowered, NEGATION_PATTERN, " ")
    tokens = F.regexp_extract_all(spaced, F.lit(TOKEN_PATTERN), 0)
    return F.transform(tokens, lambda t: F.regexp_replace(t, r"\.+$", ""))


def keep_word_tokens(tokens, min_len: int = MIN_TOKEN_LENGTH) -> Column:
    """Keep tokens of at least ``min_len`` characters that contain a lower-case
    letter and no "="."""
    return F.filter(_col(tokens), lambda t: (F.length(t) >= min_len)
                    & t.rlike(r"\p{Ll}") & ~t.contains("="))


@dataclass(frozen=True)
class TermRules:
    """Synonym replacements and stop words, applied in that order."""

    synonyms: dict
    stop_words: frozenset

    @classmethod
    def from_table(cls, rules: DataFrame) -> "TermRules":
        rows = rules.select("term", "rule_kind", "replacement").collect()
        synonyms = {r["term"]: r["replacement"] for r in rows
                    if r["rule_kind"] == "synonym" and r["term"] is not None and r["replacement"] is not None}
        stops = frozenset(r["term"] for r in rows if r["rule_kind"] == "stop" and r["term"] is not None)
        return cls(synonyms, stops)

    @classmethod
    def empty(cls) -> "TermRules":
        return cls({}, frozenset())

    def _map(self, mapping: dict) -> Column:
        keys = sorted(mapping)
        return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                                 F.array(*[F.lit(mapping[k]) for k in keys]))

    # Membership tests are written as IN lists, which the optimizer turns into
    # hash sets, so a token costs one lookup however long the lists are; the
    # replacement map is only consulted for tokens that are synonyms.

    def replace_synonyms(self, tokens) -> Column:
        if not self.synonyms:
            return _col(tokens)
        table = self._map(self.synonyms)
        keys = sorted(self.synonyms)
        return F.transform(_col(tokens), lambda t: F.when(t.isin(keys), F.element_at(table, t)).otherwise(t))

    def drop_stop_words(self, tokens) -> Column:
        if not self.stop_words:
            return _col(tokens)
        words = sorted(self.stop_words)
        return F.filter(_col(tokens), lambda t: ~t.isin(words))


def tokenize(text, rules: TermRules, min_len: int = MIN_TOKEN_LENGTH) -> Column:
    """The full text preparation: markup removal, lower-casing, splitting,
    length and letter tests, synonyms, then stop words.  Order and repeats are
    kept; a text may give an empty array."""
    kept = keep_word_tokens(raw_tokens(text), min_len)
    return rules.drop_stop_words(rules.replace_synonyms(kept))


def phrases(tokens, longest: int) -> Column:
    """All runs of 1 to ``longest`` successive tokens, joined by single spaces."""
    tokens = _col(tokens)

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(tokens) - (n - 1))
        return F.when(F.size(tokens) >= n, F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))) \
                .otherwise(F.array().cast("array<string>"))

    return F.concat(*[of_length(n) for n in range(1, longest + 1)])


def normalize_title(text) -> Column:
    """Entities decoded, lower-cased, white-space runs folded to one space, trimmed."""
    decoded = F.lower(decode_entities(_col(text)))
    folded = F.regexp_replace(decoded, r"[\s\p{Z}\x{85}]+", " ")
    return F.regexp_replace(folded, r"^ | $", "")
