"""Language identification with interpolated Kneser-Ney character models.

One model per language is fitted on a bounded sample of labelled texts.  The
models share sorted arrays of n-gram hashes, each with one log probability per
language, so a position of a text costs one lookup for all languages.  A text
gets the language with the lowest cross-entropy per character; it is rejected
when even that is far above what the language's own texts have in pieces of
about the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import by_size, documents

ORDER = 5
DISCOUNT = 0.75
#: Documents per language that a model is fitted on, about (chosen by a hash of their id).
SAMPLE_DOCS = 1000
#: Of these, every so many-th calibrates the rejection instead.
CALIBRATE_EVERY = 5
#: Standard deviations above a language's usual cross-entropy from which a text is rejected.
REJECT_AT = 8.0
#: Characters of the pieces that calibrate the rejection; the longest ones that are not longer than a text judge it.
PIECES = [1 << k for k in range(11)]
#: Most pieces of one length from one text, so that a long text does not outweigh the others.
PIECES_OF_A_TEXT = 4
#: Pieces that a limit is drawn from at least; with fewer, the limit of shorter pieces holds.
LEAST_PIECES = 20
UNDETERMINED = "und"
#: Bytes of text judged at a time.
PORTION = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_START = "\x02" * (ORDER - 1)


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts, each after ORDER - 1 start marks, and their lengths."""
    marked = [_START + text.lower() for text in texts]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return codes.astype(np.uint64), np.array([len(m) for m in marked], dtype=np.int64)


def _grams(codes: np.ndarray) -> list[np.ndarray]:
    """For k = 0 .. ORDER the hash of the k characters that end at each position."""
    hashes = [np.zeros(len(codes), dtype=np.uint64)]
    for _ in range(ORDER):
        before = np.concatenate([hashes[0][:1], hashes[-1][:-1]])
        hashes.append((before + codes + np.uint64(1)) * _STEP)
    return hashes


def _text_positions(lengths: np.ndarray) -> np.ndarray:
    """True where a position holds a character of a text, not a start mark."""
    real = np.ones(int(lengths.sum()), dtype=bool)
    starts = np.cumsum(lengths) - lengths
    for k in range(ORDER - 1):
        real[starts + k] = False
    return real


def _added(table: dict[str, np.ndarray], more: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Both tables as one: each gram once, with the sum of its counts."""
    if not table:
        return more
    both = {name: np.concatenate([table[name], more[name]]) for name in table}
    _, first, place = np.unique(both["gram"], return_index=True, return_inverse=True)
    count = np.bincount(place, both["count"]).astype(np.int64)
    return {name: numbers[first] for name, numbers in both.items()} | {"count": count}


def _ngram_table(texts: list[str]) -> list[dict[str, np.ndarray]]:
    """Distinct n-grams by order with their context, suffix and Kneser-Ney count."""
    tables: list[dict[str, np.ndarray]] = [{} for _ in range(ORDER)]
    # Distinct grams are gathered portion by portion, so that memory follows them and not the texts.
    for _, part in _portions(texts):
        codes, lengths = _characters(part)
        hashes, real = _grams(codes), _text_positions(lengths)
        for k in range(1, ORDER + 1):
            before = np.concatenate([hashes[0][:1], hashes[k - 1][:-1]])
            gram, first, count = np.unique(hashes[k][real], return_index=True, return_counts=True)
            found = {"gram": gram, "context": before[real][first], "suffix": hashes[k - 1][real][first], "count": count}
            tables[k - 1] = _added(tables[k - 1], found)
    for shorter, longer in zip(tables, tables[1:]):
        # Below the highest order a gram counts once for each different character before it.
        suffix, count = np.unique(longer["suffix"], return_counts=True)
        shorter["count"] = count[np.searchsorted(suffix, shorter["gram"])]
    return tables


class HashArray:
    """A sorted array of hashes that is entered through their leading bits."""

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.index = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each wanted hash is or would be, and whether it is there."""
        at = self.index[(wanted >> self.shift).astype(np.int64)]
        late = np.flatnonzero(self.keys[at] < wanted)
        while late.size:
            at[late] += 1
            late = late[self.keys[at[late]] < wanted[late]]
        return at, (self.keys[at] == wanted) & (at < self.size)


class Models:
    """The languages' models over common n-gram arrays."""

    def __init__(self, tables: dict[str, list[dict[str, np.ndarray]]]):
        self.languages = sorted(tables)
        self.grams: list[HashArray] = []
        self.logs: list[np.ndarray] = []
        self.contexts: list[HashArray] = []
        self.backoffs: list[np.ndarray] = []
        lower = np.array([[]])
        for k in range(ORDER):
            own = [tables[language][k] for language in self.languages]
            gram, first = np.unique(np.concatenate([t["gram"] for t in own]), return_index=True)
            context = np.concatenate([t["context"] for t in own])[first]
            suffix = np.concatenate([t["suffix"] for t in own])[first]
            contexts = np.unique(context)
            place = np.searchsorted(contexts, context)
            if k == 0:
                self.floor = -np.log(len(gram) + 1.0)
                below = np.full((len(gram), len(own)), 1.0 / (len(gram) + 1))
            else:
                below = lower[np.searchsorted(self.grams[-1].keys[:-1], suffix)]
            chance = np.empty((len(gram), len(own)))
            backoff = np.ones((len(contexts), len(own)))
            for j, t in enumerate(own):
                count = np.zeros(len(gram))
                count[np.searchsorted(gram, t["gram"])] = t["count"]
                total = np.bincount(place, count, len(contexts))
                kinds = np.bincount(place, count > 0, len(contexts))
                seen = total > 0
                backoff[seen, j] = DISCOUNT * kinds[seen] / total[seen]
                chance[:, j] = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[place] + backoff[place, j] * below[:, j]
            lower = chance
            self.grams.append(HashArray(gram))
            self.logs.append(np.log(chance).astype(np.float32))
            self.contexts.append(HashArray(contexts))
            self.backoffs.append(np.log(backoff).astype(np.float32))

    def _log_chances(self, hashes: list[np.ndarray], at: np.ndarray, k: int) -> np.ndarray:
        """Log probabilities by language of the characters at positions ``at``, from order k down."""
        if k == 0:
            return np.full((len(at), len(self.languages)), self.floor, dtype=np.float32)
        place, found = self.grams[k - 1].find(hashes[k][at])
        place[~found] = 0
        logs = self.logs[k - 1][place]
        missing = np.flatnonzero(~found)
        if missing.size:
            rest = at[missing]
            shorter = self._log_chances(hashes, rest, k - 1)
            before = hashes[k - 1][rest - 1] if k > 1 else np.zeros(len(rest), dtype=np.uint64)
            context, known = self.contexts[k - 1].find(before)
            shorter[known] += self.backoffs[k - 1][context[known]]
            logs[missing] = shorter
        return logs

    def cross_entropies(self, texts: list[str]) -> np.ndarray:
        """Nats per character of each text under each language; no text may be empty."""
        codes, lengths = _characters(texts)
        at = np.flatnonzero(_text_positions(lengths))
        logs = self._log_chances(_grams(codes), at, ORDER)
        sizes = lengths - (ORDER - 1)
        sums = np.add.reduceat(logs, np.cumsum(sizes) - sizes, axis=0, dtype=np.float64)
        return -sums / sizes[:, None]


def _portions(texts: list[str], characters: int = 100_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts, up to about so many characters at a time, with the first one's place."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > characters:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


class LanguageModel:
    """Fitted models with each language's highest accepted cross-entropy by length; see ``fit`` and ``identify``."""

    def __init__(self, models: Models | None, highest: dict[str, list[float]]):
        self.models, self.highest = models, highest

    def limits(self, best: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The highest accepted cross-entropy of texts with the given best languages and lengths."""
        highest = np.array([self.highest.get(x, [np.inf] * len(PIECES)) for x in self.models.languages])
        return highest[best, np.searchsorted(PIECES, characters, side="right") - 1]

    def predict(self, texts: list[str | None]) -> dict[str, list]:
        n = len(texts)
        out = {"lang_pred": [UNDETERMINED] * n, "score": [0.0] * n, "cross_entropy": [None] * n, "rejected": [True] * n}
        rows = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))] if self.models else []
        for start, part in _portions([texts[i] for i in rows]):
            entropies = self.models.cross_entropies(part)
            best, size = entropies.argmin(axis=1), np.array([len(t.lower()) for t in part])
            lowest = entropies.min(axis=1)
            score = 1 / np.exp((lowest[:, None] - entropies) * size[:, None]).sum(axis=1)
            rejected = lowest > self.limits(best, size)
            for j, i in enumerate(rows[start : start + len(part)]):
                out["lang_pred"][i] = self.models.languages[best[j]]
                out["score"][i] = float(score[j])
                out["cross_entropy"][i] = float(lowest[j])
                out["rejected"][i] = bool(rejected[j])
        return out


def _sample(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, size: int) -> DataFrame:
    """About ``size`` rows of each language, by a hash of their id; column ``calibrate`` marks some."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)).alias("draw"),
    )
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    share = F.lit(float(size) * (1 << 30)) / F.col("rows")
    return (
        rows.join(F.broadcast(sizes), "lang").where(F.col("draw") < share)
        .select("lang", "text", (F.pmod(F.col("draw"), F.lit(CALIBRATE_EVERY)) == 0).alias("calibrate"))
    )


def _pieces(texts: DataFrame) -> DataFrame:
    """(lang, size, text): the first pieces of each text, for every length in ``PIECES`` that it has."""
    sized = texts.select("lang", "text", F.explode(F.lit(PIECES)).alias("size")).where("char_length(text) >= size")
    last = F.least(F.lit(PIECES_OF_A_TEXT), F.floor(F.char_length("text") / F.col("size")).cast("int")) - 1
    return sized.select("lang", "size", "text", F.explode(F.sequence(F.lit(0), last)).alias("place")).select(
        "lang", "size", F.col("text").substr(F.col("place") * F.col("size") + 1, F.col("size")).alias("text")
    )


def fit(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
) -> LanguageModel:
    """Fit one model per value of ``lang_col`` on about ``sample_docs`` rows of each.

    Rows with a null language or text are left out.  Without any row the model
    knows no language and rejects every text.
    """
    sample = _sample(labelled, id_col, text_col, lang_col, sample_docs)

    def count(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        texts = [t for t in rows["text"] if t]
        if not texts:
            return pd.DataFrame({"lang": [], "k": [], "part": [], "numbers": []})
        return pd.DataFrame(
            [
                (key[0], k, part, numbers.astype(np.uint64).tobytes())
                for k, table in enumerate(_ngram_table(texts))
                for part, numbers in table.items()
            ],
            columns=["lang", "k", "part", "numbers"],
        )

    counted = sample.where("not calibrate").select("lang", "text").groupBy("lang")
    tables: dict[str, list[dict[str, np.ndarray]]] = {}
    for row in counted.applyInPandas(count, "lang string, k int, part string, numbers binary").collect():
        table = tables.setdefault(row.lang, [{} for _ in range(ORDER)])
        table[row.k][row.part] = np.frombuffer(row.numbers, dtype=np.uint64)
    if not tables:
        return LanguageModel(None, {})
    model = LanguageModel(Models(tables), {})
    judged = identify(_pieces(sample.where("calibrate")), model, keep=["lang", "size"]).where("lang_pred = lang")
    limits = judged.groupBy("lang", "size").agg(
        F.count("*").alias("pieces"), (F.avg("cross_entropy") + REJECT_AT * F.stddev("cross_entropy")).alias("highest")
    )
    found = {(r.lang, r.size): r.highest for r in limits.where(F.col("pieces") >= LEAST_PIECES).collect()}
    for language in model.models.languages:
        highest = [np.inf]
        for size in PIECES:
            highest.append(found.get((language, size), highest[-1]))
        model.highest[language] = highest[1:]
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with lang_pred, score, cross_entropy and rejected.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter;
    such texts count as rejected.  Columns of ``docs`` with one of the four names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": "string", "score": "double", "cross_entropy": "double", "rejected": "boolean"}
    names = [c for c in (docs.columns if keep is None else keep) if c not in added]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names] + [f"{c} {t}" for c, t in added.items()])
    types = {"lang_pred": pa.string(), "score": pa.float64(), "cross_entropy": pa.float64(), "rejected": pa.bool_()}
    source = docs.select(*[docs[c] for c in names], docs[text_col].alias("_text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, PORTION, "_text"):
                found = shared.value.predict(batch.column(len(names)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(names)], *[pa.array(found[c], t) for c, t in types.items()]],
                    names=[*names, *types],
                )

    return source.mapInArrow(predict, schema)


def in_fold(id_column: Column, folds: int, fold: int) -> Column:
    """True for rows whose id, hashed as text, falls into a fold."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them (``held_out``) is never learned from."""
    docs = documents(spark, folder)
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit(docs.where(~held_out))
    return identify(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected"
    )


def drop_unknown_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the rows whose text is in none of the languages that its labels name."""
    model = fit(docs, id_col, text_col, lang_col)
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, PORTION, text_col):
                rejected = shared.value.predict(batch.column(place).to_pylist())["rejected"]
                yield batch.filter(pa.array([not r for r in rejected], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)
