"""DuckDB fragments shared by the reference SQL of the text jobs: markup
removal, entity decoding (the entities the site sends: &lt; &gt; &quot; &#39;
and &amp;, decoded last so decoding is one pass), tokens, and the clustering
corpus with its vocabulary and unit TF-IDF weights."""

def decoded(text: str) -> str:
    out = text
    for entity, char in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&amp;", "&")]:
        out = f"replace({out}, '{entity}', '{char}')"
    return out


def plain(text: str) -> str:
    blocks = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
    tags = r"</?[A-Za-z!][^>]*>"
    return decoded(f"regexp_replace(regexp_replace({text}, '{blocks}', '', 'g'), '{tags}', '', 'g')")


def tokens(text: str) -> str:
    pattern = r"[^\s\x0B\p{Z}\x{85},;:@#$%&?!()\[\]{}<>\"'`*]+".replace("'", "''")
    spaced = f"regexp_replace(lower({plain(text)}), 'n''t\\b', ' ', 'g')"
    raw = f"list_transform(regexp_extract_all({spaced}, '{pattern}'), lambda x: regexp_replace(x, '\\.+$', ''))"
    kept = f"list_filter({raw}, lambda x: length(x) > 3 AND regexp_matches(x, '\\p{{Ll}}') AND NOT contains(x, '='))"
    synonyms = f"list_transform({kept}, lambda x: coalesce(map_extract_value(r.syn, x), x))"
    return f"list_filter({synonyms}, lambda x: NOT list_contains(r.stops, x))"


RULES = """r AS (SELECT map_from_entries(list({'k': term, 'v': replacement}) FILTER (WHERE rule_kind = 'synonym')) AS syn,
                  coalesce(list(term) FILTER (WHERE rule_kind = 'stop'), []) AS stops FROM term_rules)"""

CORPUS = f"""{RULES},
d AS (SELECT question_id, arg_max(title, (loaded_at, title)) AS title FROM question_snaps
      WHERE snapshot_date = DATE '2026-12-11' AND queried_tag = 'mail-addin' GROUP BY 1),
tok AS (SELECT d.question_id, d.title, {tokens('d.title')} AS tokens FROM d, r),
n AS (SELECT count(*) AS n FROM tok),
dfs AS (SELECT term, count(*) AS df FROM (SELECT DISTINCT question_id, unnest(tokens) AS term FROM tok) GROUP BY 1),
vocab AS (SELECT term, df, ln((1 + n) / (1 + df)) + 1 AS idf FROM dfs, n WHERE df >= 10 AND df <= floor(0.5 * n)),
tf AS (SELECT question_id, term, count(*) AS c FROM (SELECT question_id, unnest(tokens) AS term FROM tok) GROUP BY 1, 2),
raw AS (SELECT question_id, term, c * idf AS w FROM tf JOIN vocab USING (term)),
wts AS (SELECT question_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY question_id)) AS weight FROM raw)"""

