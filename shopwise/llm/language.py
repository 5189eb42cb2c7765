"""Language identification by a small recurrent network over the bytes of a text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopwise.llm.tables import text_slices

#: Bytes of one window: the network starts afresh at each, so a text of any length takes
#: constant memory and all windows are read side by side.
WINDOW = 64
HIDDEN = 8
UNKNOWN = "und"


class Model(NamedTuple):
    """Gated recurrent units reading forwards and backwards, and a softmax over both states.

    The first axis is the direction, the second the update gate, reset gate and candidate state."""
    languages: list[str]
    inputs: np.ndarray   # (2, 3, 256, HIDDEN): what each byte adds
    states: np.ndarray   # (2, 3, HIDDEN, HIDDEN)
    output: np.ndarray   # (2 * HIDDEN, languages)
    bias: np.ndarray


def _read(inputs: np.ndarray, states: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each byte of ``windows`` (time, window), one direction: (time, window, HIDDEN)."""
    def layer(i: int, column: np.ndarray, state: np.ndarray) -> np.ndarray:
        x = np.take(inputs[i], column, axis=0, mode="clip")
        x += state @ states[i]
        return np.tanh(x, out=x)

    def gate(i: int, column: np.ndarray, state: np.ndarray) -> np.ndarray:
        x = layer(i, column, state)
        x += 1
        x *= 0.5
        return x

    state = np.zeros((windows.shape[1], HIDDEN), np.float32)
    out = np.empty((*windows.shape, HIDDEN), np.float32)
    for t, column in enumerate(windows):
        update, reset = gate(0, column, state), gate(1, column, state)
        held = reset * state
        new = layer(2, column, held)
        if keep is not None:
            keep.append((state, update, reset, held, new))
        state = np.add(new, update * (state - new), out=out[t])
    return out


def _label(model: Model, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States and language probabilities at every byte of ``windows`` (time, window)."""
    both = np.concatenate([_read(model.inputs[0], model.states[0], windows),
                           _read(model.inputs[1], model.states[1], windows[::-1])[::-1]], axis=2)
    return both, _softmax(both, model)


def _softmax(both: np.ndarray, model: Model) -> np.ndarray:
    chances = both.reshape(-1, both.shape[-1]) @ model.output
    chances += model.bias
    np.exp(np.clip(chances, -60, 60, out=chances), out=chances)
    chances /= chances @ np.ones((chances.shape[1], 1), np.float32)
    return chances.reshape(*both.shape[:-1], -1)


def _gradients(model: Model, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Cross-entropy gradients at all positions, carried back through time in both directions."""
    n, kept, sides = HIDDEN, ([], []), (windows, windows[::-1])
    read = [_read(model.inputs[d], model.states[d], sides[d], kept[d]) for d in (0, 1)]
    both = np.concatenate([read[0], read[1][::-1]], axis=2)
    error = _softmax(both, model)
    error[:, np.arange(len(target)), target] -= 1
    error /= windows.size
    d_inputs, d_states = np.zeros_like(model.inputs), np.zeros_like(model.states)
    d_output = both.reshape(-1, 2 * n).T @ error.reshape(-1, error.shape[2])
    above = error @ model.output.T
    for d, from_output in ((0, above[:, :, :n]), (1, above[::-1, :, n:])):
        carried, weights = np.zeros_like(from_output[0]), model.states[d]
        into = np.empty((3, *from_output.shape), np.float32)
        for t in range(len(windows) - 1, -1, -1):
            state, update, reset, held, new = kept[d][t]
            carried = carried + from_output[t]
            into[2, t] = carried * (1 - update) * (1 - new * new)
            d_held = into[2, t] @ weights[2].T
            into[0, t] = carried * (state - new) * 2 * update * (1 - update)
            into[1, t] = d_held * state * 2 * reset * (1 - reset)
            d_states[d] += [state.T @ into[0, t], state.T @ into[1, t], held.T @ into[2, t]]
            carried = carried * update + d_held * reset + into[0, t] @ weights[0].T + into[1, t] @ weights[1].T
        for i in range(3):
            np.add.at(d_inputs[d, i], sides[d].ravel(), into[i].reshape(-1, n))
    return [d_inputs, d_states, d_output, error.sum(axis=(0, 1))]


def training_sample(labelled: DataFrame, per_language: int = 300, key: str = "doc_id", text: str = "text",
                    language: str = "lang") -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of the key: the bound on what is
    fitted, whatever the size of the corpus.  Every language is learned; of one with up to
    ``per_language`` rows, all are taken.  Rows without text or language are left out."""
    usable = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = usable.groupBy(F.col(language).alias("_language")).agg((per_language / F.count("*")).alias("_share"))
    chance = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(17)), F.lit(1_000_003)) / 1_000_003.0
    return (usable.select(text, language, chance.alias("_chance")).join(counts, F.col(language) == F.col("_language"))
            .where("_chance < _share").select(text, language))


def fit(labelled: DataFrame, per_language: int = 300, windows_per_text: int = 8, passes: int = 300,
        batch: int = 256, text: str = "text", language: str = "lang", **columns: str) -> Model:
    """Train on ``training_sample(labelled)``: ``windows_per_text`` windows spread over each text.

    Deterministic for equal input.  Without labelled rows the model knows no language."""
    rows = sorted(tuple(r) for r in training_sample(labelled, per_language, text=text, language=language,
                                                    **columns).collect())
    languages = sorted({r[1] for r in rows})
    random = np.random.default_rng(7)
    windows, target = [], []
    for body, name in rows:
        data = np.frombuffer(body.encode(), np.uint8)
        for start in np.linspace(0, max(0, len(data) - WINDOW), windows_per_text).astype(int):
            piece = data[start:start + WINDOW]
            windows.append(np.pad(piece, (0, WINDOW - len(piece)), constant_values=32))
            target.append(languages.index(name))
    spread = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    model = Model(languages, spread(2, 3, 256, HIDDEN), spread(2, 3, HIDDEN, HIDDEN),
                  spread(2 * HIDDEN, len(languages)), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return model
    windows, target = np.array(windows, np.intp), np.array(target)
    each = [np.flatnonzero(target == i) for i in range(len(languages))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in model[1:]]
    for step in range(1, passes + 1):
        chosen = np.concatenate([random.choice(own, -(-batch // len(each))) for own in each])
        slopes = _gradients(model, windows[chosen].T, target[chosen])
        rate = 0.02 * min(1, 2 - 2 * step / (passes + 1))
        for weight, slope, moment in zip(model[1:], slopes, moments):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope * slope - moment[1])
            weight -= (rate * (moment[0] / (1 - 0.9 ** step))
                       / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def _pooled(model: Model, data: np.ndarray, bounds: np.ndarray, at_once: int = 2048) -> np.ndarray:
    """Mean language probabilities over all bytes of each text: (texts, languages)."""
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    text_of = np.repeat(np.arange(len(sizes)), counts)
    starts = bounds[text_of] + WINDOW * (np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts))
    lengths = np.minimum(WINDOW, bounds[text_of + 1] - starts)
    padded = np.concatenate([data, np.full(WINDOW, 32, np.uint8)])
    sums = np.zeros((len(sizes), len(model.languages)))
    steps = np.arange(WINDOW)[:, None]
    for i in range(0, len(starts), at_once):
        part = slice(i, i + at_once)
        inside = steps < lengths[part]
        windows = np.where(inside, padded[starts[part] + steps], 32).astype(np.intp)
        labels = np.einsum("twl,tw->wl", _label(model, windows)[1], inside.astype(np.float32))
        np.add.at(sums, text_of[part], labels)
    return sums / np.maximum(sizes, 1)[:, None]


def predict(docs: DataFrame, model: Model, returned: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """(``returned`` columns, lang_pred, score) for every row: the language whose probability,
    averaged over all bytes of the whole text, is highest, and that probability.

    A text that is null or without letters, or any text when the model knows no language, is
    ``und`` with score 0.  Ties go to the alphabetically first language; repeated rows get equal
    answers; an empty table gives no rows."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, "body"):
            lettered = rows.column(1).to_numpy(zero_copy_only=False)
            names, scores = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
            if model.languages:
                chances = _pooled(model, data, bounds)
                names[lettered] = np.array(model.languages, object)[chances.argmax(axis=1)][lettered]
                scores[lettered] = np.minimum(chances.max(axis=1), 1)[lettered]
            yield pa.record_batch([*rows.columns[2:], pa.array(names, pa.string()), pa.array(scores)],
                                  [*returned, "lang_pred", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    schema = StructType([docs.schema[c] for c in returned]).add("lang_pred", "string").add("score", "double")
    return (docs.select(F.col(text).alias("body"), lettered.alias("lettered"), *(F.col(c) for c in returned))
            .toDF("body", "lettered", *(f"_{i}" for i in range(len(returned)))).mapInArrow(label, schema))
