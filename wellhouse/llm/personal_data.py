"""Personal data in texts, by weak supervision.

Strict patterns find e-mail and IP addresses, card and phone numbers.  Looser
patterns propose further spans.  Labelers (format, gazetteer, context, shape)
vote on every span or abstain; expectation-maximisation estimates how reliable
each labeler is from their agreement alone, and the probable labels train the
classifier that decides about the proposed spans.  Texts are only touched by
DataFrame expressions; the driver sees counts of vote patterns.
"""
from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse.llm.common import checkpointed, table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# For each kind: a text that must occur, the pattern, and a test of the match.
# Look-behinds keep long runs from being tried at each of their characters.
STRICT = {
    "email": ("@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"hit rlike '^{_OCTET}([.]{_OCTET}){{3}}$'"),
    "card": ("", r"[0-9](?:[ -]?[0-9])++",
             "length(hit) >= 16 and length(translate(hit, ' -', '')) between 16 and 19 "
             "and luhn_check(translate(hit, ' -', ''))"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]", "length(regexp_replace(hit, '[^0-9]', '')) between 8 and 15"),
}
LOOSE = {
    "email": ("at", rf"(?<!{_LOCAL}){_LOCAL}++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]++)++",
              "true"),
    "card": ("", r"(?<![0-9.-])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9])", "luhn_check(translate(hit, ' -', ''))"),
    "phone": ("", r"(?<![0-9+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])", "true"),
}
# Gazetteers: common top-level domains, networks in public use, issuers' first digits, area codes' first digits.
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es|it|nl|us|ca|au|in|br|ru|ch|jp)$",
    "ip": r"^([1-9]|[1-9][0-9]|1[013-9][0-9]|12[0-689]|2[01][0-9]|22[0-3])[.]",
    "card": r"^(3[47]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^([+]|[(]?[2-9])",
}
# Words before a span that speak for and against personal data.
CUES = {
    "email": ("mail|contact|write|address|from|to|cc", "example|format|user@"),
    "ip": ("ip|host|server|address|client|login", "version|release|section|chapter|build"),
    "card": ("card|visa|master|amex|credit|debit|pay", "order|isbn|serial|track|part|invoice"),
    "phone": ("tel|phone|call|mobile|cell|fax|contact|ring", "order|isbn|serial|part|item|invoice"),
}
VOTERS = 4
BY_START = "(a, b) -> case when a.start < b.start then -1 when a.start > b.start then 1 else 0 end"
_SPAN = "array<struct<kind:string,start:int,end:int,strict:boolean,votes:string>>"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spans(kind: str, strict: bool) -> str:
    """SQL for the leftmost non-overlapping matches of a kind in ``text`` that
    pass its test: code-point places, and each labeler's vote (1, 0, or x)."""
    needed, pattern, test = (STRICT if strict else LOOSE)[kind]
    found = _quoted(pattern)
    cue, counter = CUES[kind]
    votes = f"""concat(
        {"'1'" if strict else "'x'"},
        if(hit rlike {_quoted(GAZETTEER[kind])}, '1', '0'),
        case when context rlike {_quoted(f'(?i)(^|[^a-z])({counter})[^a-z]')} then '0'
             when context rlike {_quoted(f'(?i)(^|[^a-z])({cue})[^a-z]')} then '1' else 'x' end,
        if(context rlike '[A-Za-z0-9_=/#-]$', '0', '1'))"""
    votes = votes.replace("context", "substring(text, greatest(m.start - 23, 1), least(m.start, 24))").replace("hit", "m.hit")
    spans = f"""transform(filter(aggregate(
        arrays_zip(split(text, {found}, -1), regexp_extract_all(text, {found}, 0)),
        named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int,hit:string>>)),
        (a, z) -> named_struct('at', a.at + length(z.`0`) + coalesce(length(z.`1`), 0), 'spans',
            if(z.`1` is null, a.spans, concat(a.spans, array(named_struct('start', a.at + length(z.`0`),
                'end', a.at + length(z.`0`) + length(z.`1`), 'hit', z.`1`))))),
        a -> a.spans), m -> {test.replace('hit', 'm.hit')}),
        m -> named_struct('kind', '{kind}', 'start', m.start, 'end', m.end, 'strict', {str(strict).lower()}, 'votes', {votes}))"""
    digits = "[0-9]([ -]?[0-9]){15}" if strict else "[0-9]{3}"  # what every span without a needed text holds
    there = f"contains(text, {_quoted(needed)})" if needed else f"text rlike '{digits}'"
    return f"if({there}, {spans}, cast(array() as {_SPAN}))"


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``strict`` and ``loose``, the spans found in ``text``.  Loose spans
    that touch a strict one are left out."""
    return (docs.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("strict", F.expr(f"concat({', '.join(_spans(k, True) for k in KINDS)})"))
            .withColumn("loose", F.expr(f"concat({', '.join(_spans(k, False) for k in LOOSE)})"))
            .withColumn("loose", F.expr(
                "if(size(loose) = 0, loose, filter(loose, l -> not exists(strict, s -> l.start < s.end and s.start < l.end)))")))


def estimate_labels(patterns: dict[tuple[str, str], int], steps: int = 50) -> dict[tuple[str, str], float]:
    """Expectation-maximisation over counts of (kind, votes): the probability
    that spans with these votes are personal data.  ``x`` is no vote."""
    right = {(v, c): 0.8 for v in range(VOTERS) for c in (0, 1)}  # chance that a voter is right about class c
    prior, belief = 0.5, {}
    for _ in range(steps):
        for pattern in patterns:
            odds = math.log(prior / (1 - prior))
            for voter, vote in enumerate(pattern[1]):
                if vote != "x":
                    yes, no = right[voter, 1], 1 - right[voter, 0]
                    odds += math.log(yes / no) if vote == "1" else math.log((1 - yes) / (1 - no))
            belief[pattern] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        total = sum(patterns.values())
        prior = (sum(belief[p] * n for p, n in patterns.items()) + 1) / (total + 2)
        for voter, c in right:
            voted = [(belief[p] if c else 1 - belief[p], n, p[1][voter]) for p, n in patterns.items() if p[1][voter] != "x"]
            # Counted as if each voter had been right 8 times in 10 before.
            right[voter, c] = ((sum(b * n for b, n, v in voted if v == str(c)) + 8)
                               / (sum(b * n for b, n, _ in voted) + 10))
    return belief


def learn_patterns(found: DataFrame) -> list[str]:
    """Train the span classifier on the candidates and return the patterns
    (``kind`` and votes) that it takes for personal data."""
    spans = found.select(F.explode(F.concat("strict", "loose")).alias("s")).groupBy("s.kind", "s.votes").count()
    patterns = {(kind, votes): n for kind, votes, n in spans.collect()}  # some hundred kinds of pattern at most
    if not any(votes[0] == "x" for _, votes in patterns):
        return []
    belief = estimate_labels(patterns)
    # The format labeler only knows strict spans, so the classifier judges by the others.
    rows = [([float(kind == k) for k in KINDS] + [float(v == w) for v in votes[1:] for w in "10"], label,
             patterns[kind, votes] * (p if label else 1 - p) + 1e-6, kind + votes)
            for (kind, votes), p in belief.items() for label in (0.0, 1.0)]
    data = found.sparkSession.createDataFrame(
        rows, "features array<double>, label double, weight double, pattern string").coalesce(1)
    data = data.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30).fit(data)
    judged = model.transform(data.where("label = 1")).where(vector_to_array("probability")[1] >= 0.5)
    return [row.pattern for row in judged.select("pattern").collect()]


def accepted(patterns: list[str]) -> Column:
    """All spans that count: every strict one, and the loose ones of these patterns."""
    known = F.array(*[F.lit(p) for p in patterns]) if patterns else F.expr("cast(array() as array<string>)")
    return F.concat("strict", F.filter("loose", lambda s: F.array_contains(known, F.concat(s["kind"], s["votes"]))))


def _listed(spans: str) -> Column:
    """``kind:start:end`` by kind, then start."""
    each = ", ".join(f"array_sort(filter({spans}, s -> s.kind = '{k}'), {BY_START})" for k in KINDS)
    return F.expr(f"array_join(transform(concat({each}), s -> concat(s.kind, ':', s.start, ':', s.end)), ',')")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns for each row of ``docs`` (``doc_id``, ``text``) the counts of strict
    spans, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, ``base_sha256``,
    the digest of their list, and ``spans``, the list with the added ones:
    ``kind:start:end`` in code points, end exclusive, by kind and start.  A null
    text is empty, null ids and repeated rows are kept, other columns ignored.
    """
    found = checkpointed(with_candidates(docs.select("doc_id", "text")).drop("text"))
    found = found.withColumn("all", accepted(learn_patterns(found)))
    counts = [F.expr(f"cast(size(filter(strict, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("strict"), 256).alias("base_sha256"), _listed("all").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in
    ``[EMAIL]``.  All columns stay; texts without personal data don't change."""
    found = with_candidates(docs.select("text"))
    patterns = learn_patterns(checkpointed(found.drop("text").where("size(strict) + size(loose) > 0")))
    marked = with_candidates(docs.select("text", F.struct("*").alias("row"))).withColumn("spans", accepted(patterns))
    replaced = F.expr(f"""aggregate(
        array_sort(spans, {BY_START}),
        named_struct('at', 0, 'parts', cast(array() as array<string>)),
        (a, s) -> if(s.end <= a.at, a, named_struct('at', s.end, 'parts', concat(a.parts, array(
            substring(text, a.at + 1, greatest(s.start - a.at, 0)), concat('[', upper(s.kind), ']'))))),
        a -> concat(array_join(a.parts, ''), substring(text, a.at + 1)))""")
    text = F.when(F.size("spans") > 0, replaced).otherwise(F.col("row.text"))
    return marked.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(table(spark, sf_dir, "documents", "doc_id", "text"))
