"""Benchmark decontamination by question templates.

Numbers, names and units become typed placeholders, so a benchmark question
with other values keeps its template.  Windows of template tokens are matched
by hash; then the values that stand in the placeholders must correspond: one
value of the item always became the same value in the document.  Windows with
too few plain words say little as templates, so they are matched word by word.

Many items may open with the same words.  Such windows never pair items with
documents: an item must share so many windows that a rarer one is among them.
Common windows are only counted for the pairs that rarer ones have found.
"""
from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellhouse.llm.common import checkpointed, sent_whole_if_small, table, text_key
from wellhouse.llm.numbers import Kept
from wellhouse.llm.shingles import windows

WINDOW, LEAST_WORDS = 8, 5  # tokens in a window, and how many of them must be plain words
FEW = 8  # places in the benchmark up to which a window is rare
UNITS = frozenset("""mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces
ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks
month months year years percent degree degrees cent cents dollar dollars euro euros mph kmh""".split())
NUMBER_WORDS = frozenset("""two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred
thousand million""".split())
NUMBER, UNIT, NAME, WORD = 4, 8, 12, 16  # tokens below WORD are placeholders; the last two bits are flags
COULD_BE_NAME, ENDS_SENTENCE = 1, 2
_NUMBER = re.compile(r"[\W_]*\d[\d.,:/]*[\W_]*")
_MARKS = re.compile(r"[\W_]+")
OUTER_MARKS = ".,:;!?()[]\"'*_"  # around a number, not part of it


def word_token(plain: str) -> int:
    return xxhash.xxh3_64_intdigest(plain.lower()) & ~3 | WORD


class TemplateTokens(Kept):
    """Token of a word, a hash or a placeholder, with the word's flags."""

    def __init__(self):
        super().__init__(_token)


def _token(word: str) -> int:
    plain = _MARKS.sub("", word)
    lower = plain.lower()
    token = (NUMBER if _NUMBER.fullmatch(word) or lower in NUMBER_WORDS else UNIT if lower in UNITS
             else word_token(plain) if plain else 0)
    return token | COULD_BE_NAME * (plain[:1].isupper() and plain[1:].islower()) | ENDS_SENTENCE * (word[-1] in ".!?:|\"")


def template(text: str | None, known: TemplateTokens) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Template tokens of a whole text, its literal tokens, and the words behind them."""
    lines = [line.split() for line in (text or "").split("\n")]
    words = list(chain.from_iterable(lines))
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), words
    found = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    flags, tokens = found.astype(np.uint8) & 3, found & ~np.uint64(3)
    opens = np.concatenate([[True], flags[:-1] >= ENDS_SENTENCE])
    starts = np.cumsum([len(line) for line in lines[:-1]], dtype=np.int64)
    opens[starts[starts < len(words)]] = True
    literal = tokens.copy()
    for k in np.flatnonzero((tokens > 0) & (tokens < WORD)).tolist():
        literal[k] = word_token(words[k].strip(OUTER_MARKS))
    tokens[(flags & COULD_BE_NAME > 0) & ~opens & (tokens >= WORD)] = NAME
    kept = np.flatnonzero(tokens)
    return tokens[kept], literal[kept], [words[k] for k in kept] if len(kept) < len(words) else words


def template_windows(tokens: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows, and which of them hold enough plain words."""
    hashes = windows(tokens, width)
    plain = np.concatenate([[0], np.cumsum(tokens >= WORD)])
    return hashes, plain[width:] - plain[:len(plain) - width] >= min(LEAST_WORDS, width)


def _window_rows(rows: DataFrame, key: str, only: np.ndarray | None = None, widths: list[int] | None = None) -> DataFrame:
    """A row for each window: its hash, place, and the values in its slots.
    ``plain`` tells whether it has enough plain words.  If not, and at the start,
    where a word can read as a name in other surroundings, literal words are hashed.
    With ``only``, a bitmap of hashes, windows that can't match are left out.
    Windows have all ``widths``, or without them the usual one; then a shorter
    text is one window."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = TemplateTokens()
        for batch in batches:
            ids, keys, found, places, totals, sizes, plain, slots = [], [], [], [], [], [], [], []
            for doc, own, text in zip(batch[key].astype("Int64"), batch["text_key"], batch["text"]):
                tokens, literal, words = template(text, known)
                if not len(tokens):
                    continue
                for width in [min(WINDOW, len(tokens))] if widths is None else widths:
                    if width > len(tokens):
                        continue
                    hashes, good = template_windows(tokens, width)
                    total = int(good.sum())
                    exact = windows(literal, width)
                    by_template, by_word = good, ~good | (exact != hashes)
                    if only is None:
                        by_word[1:] &= ~good[1:]
                    else:
                        by_template, by_word = good & _marked(only, hashes), by_word & _marked(only, exact)
                    for chosen, values, slotted in (by_template, hashes, True), (by_word, exact, False):
                        for k in np.flatnonzero(chosen).tolist():
                            ids.append(doc)
                            keys.append(own)
                            found.append(int(values[k].view(np.int64)))
                            places.append(k)
                            totals.append(total)
                            sizes.append(len(tokens))
                            plain.append(bool(good[k]))
                            slots.append([_MARKS.sub("", words[k + j]).lower() for j, t in enumerate(tokens[k:k + width])
                                          if t < WORD] if slotted else [])
            if ids:
                yield pd.DataFrame({key: pd.array(ids, "Int64"), "text_key": keys, "window": found,
                                    "place": places, "windows": totals, "tokens": sizes, "plain": plain,
                                    "slots": slots})

    return rows.select(key, "text", text_key("text").alias("text_key")).mapInPandas(
        compute, f"{key} long, text_key long, window long, place int, windows int, tokens int, "
                 "plain boolean, slots array<string>")


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = hashes >> np.uint64(40)
    return bitmap[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 == 1


def _bitmap(items: DataFrame) -> np.ndarray:
    """Two megabytes that tell which upper 24 bits occur among the items' windows."""
    cells = (items.select(F.shiftrightunsigned("window", 43).alias("byte"),
                          F.pmod(F.shiftrightunsigned("window", 40), F.lit(8)).alias("bit")).distinct()
             .groupBy("byte").agg(F.sum(F.expr("shiftleft(1, int(bit))")).alias("bits")).toPandas())
    bitmap = np.zeros(1 << 21, np.uint8)
    bitmap[cells["byte"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.uint8)
    return bitmap


def _parts() -> Column:
    """The parts of a document that a match counts for: all of it (null), and
    two overlapping ranges of shifts between document and item.  Matches of one
    occurrence share a range if they are shifted by up to half an item; those of
    separate occurrences lie a whole item apart and never do."""
    half = F.greatest(F.floor(F.col("item_tokens") / 2), F.lit(1))
    first = F.floor((F.col("place") - F.col("item_place")) / half)
    return F.array(F.lit(None).cast("long"), first, first - 1)


def with_common(items: DataFrame, coverage: float) -> DataFrame:
    """The items' windows with ``common``: whether the window has more than
    ``FEW`` places in the benchmark and is one of its item's most frequent.

    An item has fewer common windows than ``coverage`` asks for, so a document
    that holds enough of the item also holds a window that isn't common."""
    often = items.groupBy("window").agg(F.count(F.lit(1)).alias("places")).where(F.col("places") > FEW)
    counted = items.join(sent_whole_if_small(often), "window", "left")
    rank = F.row_number().over(Window.partitionBy("item_id", "item_key").orderBy(F.desc_nulls_last("places"), "item_place", "window"))
    all_windows = F.greatest(F.col("item_tokens") - WINDOW + 1, F.lit(1))
    fewest = F.when(F.col("item_windows") > 0, F.least("item_windows", all_windows)).otherwise(all_windows)
    enough = F.ceil(fewest * coverage - 1e-9)  # rounding must not ask for one more
    return counted.withColumn("common", F.col("places").isNotNull() & (rank < enough)).drop("places")


def matched_windows(seen: DataFrame, items: DataFrame) -> DataFrame:
    """Each window of a document with each equal one of the items that share
    one of their rarer windows with it."""
    found = seen.join(items.where(~F.col("common")), "window")
    common = items.where("common")
    if common.isEmpty():
        return found
    found = checkpointed(found)
    pairs = found.select("doc_id", "text_key", "item_id", "item_key").distinct()
    wanted = pairs.alias("p").join(common.alias("c"), (F.col("p.item_key") == F.col("c.item_key"))
                                   & F.col("p.item_id").eqNullSafe(F.col("c.item_id"))).select("p.*", *[
                                       f"c.{name}" for name in common.columns if name not in pairs.columns])
    more = wanted.alias("w").join(seen.alias("s"), (F.col("w.window") == F.col("s.window")) & (F.col("w.text_key") == F.col("s.text_key"))
                                  & F.col("w.doc_id").eqNullSafe(F.col("s.doc_id"))).select("s.*", *[
                                      f"w.{name}" for name in items.columns if name != "window"])
    return found.unionByName(more)


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.3, consistency: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other values.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns a row for each pair with at least ``coverage`` of the
    item's windows, or of those with enough plain words, in the document: ``doc_id``, ``text_key``, ``item_id``, that
    share, and ``slot_consistency``, the part of slot values that correspond,
    at least ``consistency``.  Each occurrence of the item is judged apart, and
    so is the whole document, for items in scattered pieces.  Items without letters and digits match nothing, null texts
    are empty, null ids are kept, equal rows give one result, and other
    columns are ignored.
    """
    items = _window_rows(benchmark.select("item_id", "text").distinct(), "item_id").select(
        "item_id", F.col("text_key").alias("item_key"), "window", F.col("place").alias("item_place"),
        F.col("windows").alias("item_windows"), F.col("tokens").alias("item_tokens"),
        F.col("plain").alias("item_plain"), F.col("slots").alias("item_slots"))
    items = sent_whole_if_small(with_common(checkpointed(items), coverage))
    widths = [w for w, in items.select(F.least("item_tokens", F.lit(WINDOW))).distinct().collect()]
    seen = checkpointed(_window_rows(docs, "doc_id", _bitmap(items), widths).join(items.select("window"), "window", "left_semi"))
    found = checkpointed(matched_windows(seen, items)).withColumn("part", F.explode(_parts()))  # read twice below
    pair = ["doc_id", "text_key", "item_id", "item_key"]
    part = [*pair, "part"]
    by_template = F.count_distinct(F.when(F.col("item_plain"), F.col("item_place"))) / F.nullif(F.first("item_windows"), F.lit(0))
    of_all = F.count_distinct("item_place") / F.greatest(F.first("item_tokens") - WINDOW + 1, F.lit(1))
    shares = found.groupBy(*part).agg(F.greatest(by_template, of_all).alias("coverage")).where(F.col("coverage") >= coverage)
    values = (found.select(*part, F.explode(F.arrays_zip("item_slots", "slots")).alias("v")).distinct()
              .groupBy(*part).agg((F.count_distinct("v.item_slots") / F.count(F.lit(1))).alias("slot_consistency")))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"v.{c}")) for c in part]
    joined = shares.alias("s").join(values.alias("v"), same, "left").select(
        *[f"s.{c}" for c in pair], F.struct("coverage", F.coalesce("slot_consistency", F.lit(1.0)).alias("slot_consistency")).alias("best"))
    return joined.where(F.col("best.slot_consistency") >= consistency).groupBy(*pair).agg(F.max("best").alias("best")).select(
        "doc_id", "text_key", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold items of the benchmark table."""
    return contaminated(table(spark, sf_dir, "documents", "doc_id", "text"),
                        table(spark, sf_dir, "benchmark", "item_id", "text"))
