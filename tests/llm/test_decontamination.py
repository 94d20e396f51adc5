"""Decontamination against a pair-by-pair version.  All texts are made up for the tests."""
import random
from collections import defaultdict

from wellhouse.llm import decontamination
from wellhouse.llm.decontamination import LEAST_WORDS, WINDOW, WORD, TemplateTokens, contaminated, template

WORDS = "river stone bread light morning window garden letter winter road market music paper boat tree lamp".split()
OPENING = "read the short story below and then answer the question about it"


def runs(text):
    """(place, tokens, literal tokens, has enough plain words, values in slots) of all windows."""
    tokens, literal, words = template(text, TemplateTokens())
    width = min(WINDOW, len(tokens))
    out = []
    for k in range(len(tokens) - width + 1 if width else 0):
        own = tokens[k:k + width].tolist()
        slots = [w.strip(".,?").lower() for t, w in zip(own, words[k:k + width]) if t < WORD]
        out.append((k, own, literal[k:k + width].tolist(), sum(t >= WORD for t in own) >= min(LEAST_WORDS, width), slots))
    return len(tokens), out


def share_and_consistency(doc, item):
    """The best part of a document for an item of at least one whole window, without any index."""
    size, own = item
    parts = defaultdict(lambda: (set(), set(), set()))
    for place, tokens, literal, plain, slots in own:
        for at, seen, seen_literal, seen_plain, values in doc[1]:
            by_template = plain and seen_plain and tokens == seen
            by_word = literal == seen_literal and (not plain or (place == 0 and literal != tokens))
            if not (by_template or by_word):
                continue
            first = (at - place) // max(size // 2, 1)
            for part in None, first, first - 1:
                good, every, pairs = parts[part]
                every.add(place)
                good.update([place] * plain)
                pairs.update(zip(slots, values) if by_template else ())
    plain_windows = sum(w[3] for w in own)
    best = None
    for good, every, pairs in parts.values():
        share = max(len(good) / plain_windows if plain_windows else 0, len(every) / max(size - WINDOW + 1, 1))
        same = len({a for a, _ in pairs}) / len(pairs) if pairs else 1.0
        if share >= 0.3 and same >= 0.8:
            best = max(best or (0, 0), (share, same))
    return best


def item_text(rng, length):
    words = [rng.choice(WORDS) if rng.random() < 0.85 else str(rng.randint(2, 99)) for _ in range(length)]
    return f"{OPENING} {' '.join(words)}"


def test_results_equal_those_of_comparing_all_pairs(spark):
    rng = random.Random(8)
    items = [item_text(rng, rng.choice([4, 12, 25, 40])) for _ in range(40)]
    docs = [item_text(rng, 60) for _ in range(30)]  # share only the opening
    for text in items[:25]:
        words = text.split()
        start = rng.randint(0, len(words) // 2)
        docs.append(" ".join(rng.choices(WORDS, k=9) + words[start:start + rng.randint(8, 40)] + rng.choices(WORDS, k=9)))
        docs.append(" ".join(str(int(w) + 100) if w.isdigit() else w for w in words))
    found = contaminated(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                         spark.createDataFrame(list(enumerate(items)) + [(3, items[3])], "item_id long, text string")).collect()
    doc_runs, item_runs = [runs(t) for t in docs], [runs(t) for t in items]
    expected = {(d, i): best for d, doc in enumerate(doc_runs) for i, item in enumerate(item_runs)
                if (best := share_and_consistency(doc, item))}
    assert {(r.doc_id, r.item_id): (r.coverage, r.slot_consistency) for r in found} == expected
    assert len(found) == len(expected) > 40


def test_a_common_opening_costs_no_more_than_its_rows(spark, monkeypatch):
    rng = random.Random(9)
    matched = []
    whole = decontamination.matched_windows
    monkeypatch.setattr(decontamination, "matched_windows", lambda *tables: matched.append(whole(*tables)) or matched[-1])
    for size in 50, 200:
        texts = [(k, item_text(rng, 40)) for k in range(2 * size)]
        items = spark.createDataFrame(texts[:size], "item_id long, text string")
        assert contaminated(spark.createDataFrame(texts[size:], "doc_id long, text string"), items).count() == 0
    fewer, more = (m.count() for m in matched)
    assert more <= 5 * fewer  # four times the rows; all pairs would be sixteen times as many
