"""Document log-likelihoods under a gated recurrent language model.

* Word counts cover every training text.
* A small gated recurrent network predicts the next word.  Its softmax is
  factored: first the word's class, then the word within the class.  Both start
  from the counted frequencies, so training only adds what the context tells.
* Training is truncated backpropagation in numpy.  Every partition trains from
  the same weights on its own documents and the results are averaged.
* Scoring carries the state from window to window, so a text counts as a whole
  however long it is.

Every word has a place in the network.  Words of at least a fixed share of the
corpus have their own; each of the others is dealt to a group by its hash, and
the network reads and predicts the group.  Within a group each word has its count
plus one, and the group's words never seen are one more word.

Exact counts are looked up for every token of every text: the most frequent
words from a table of bounded size in the tasks, all others by a join.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import read_documents, written

# Words of at least this share of the corpus are looked up in the tasks and predicted one by one:
# at most 1 / share words.
FREQUENT_SHARE = 1e-5
# All other words are predicted by group.  The network's first words are the end of a text and the groups.
GROUPS = 1_023
END, FIRST_WORD = 0, 1 + GROUPS
HIDDEN = 16
CLASS_SIZE = 160
# Each round of training takes another slice of the training documents; together they take all.
ROUNDS = 2
WINDOW, LANES = 24, 256
# Lanes trained side by side: few enough for a portion of documents to give many updates.
TRAINING_LANES = 64
LEARNING_RATE, FIRST_SQUARE = 0.05, 1e-6
# Tokens scored together.
TOKENS_AT_ONCE = 4_000_000
# Bytes of text split together, and bytes of words counted together.
TEXT_AT_ONCE, WORDS_AT_ONCE = 1 << 22, 1 << 26
# Rows of the output layer worked on together, few enough for a processor's cache.
ROWS_AT_ONCE = 2_048
# Classes whose weights are updated together, for the same reason.
CLASSES_AT_ONCE = 17
# Weights averaged together, and the most networks that one task averages them over in the first step.
PIECE, NETWORKS = 1 << 16, 100


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded text, or of one text that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_AT_ONCE, prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(a, b - a)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space with ASCII letters in lower case, and how many there are up to each text's end."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # An empty text would be split into one empty word, a NULL has none.
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, trimmed.type), trimmed))
    return lists.values.cast(pa.binary()), lists.offsets.to_numpy()[1:]


def word_hashes(words: pa.Array) -> np.ndarray:
    found = map(xxhash.xxh64_intdigest, words.to_numpy(zero_copy_only=False))
    return (np.fromiter(found, np.uint64, len(words)) - np.uint64(1 << 63)).view(np.int64)


def word_counts(training: DataFrame) -> DataFrame:
    """``(hash, n, word)`` of every distinct word in the texts.

    ``word`` is filled for every word of at least ``FREQUENT_SHARE`` of the
    corpus: such a word has that share in at least one of the counted portions.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Array] = []

        def counted() -> pa.RecordBatch:
            words, n = pa.chunked_array(held, pa.binary()).value_counts().flatten()
            least = FREQUENT_SHARE * sum(map(len, held))
            named = pc.if_else(pc.greater_equal(n, least), words, pa.scalar(None, words.type))
            return pa.RecordBatch.from_arrays([pa.array(word_hashes(words)), n, named], ["hash", "n", "word"])

        for portion in portions(batches):
            held.append(words_of(portion["text"])[0])
            if sum(words.nbytes for words in held) >= WORDS_AT_ONCE:
                yield counted()
                held.clear()
        if held:
            yield counted()

    found = training.select("text").mapInArrow(count, "hash long, n long, word binary")
    return written(found.groupBy("hash").agg(F.sum("n").alias("n"), F.max("word").alias("word")), "counts")


class Network(NamedTuple):
    """Weights: input table, recurrence, class layer and the layer of each class's words.

    The output layers' last row is for an input that is always one.
    """

    table: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray) -> "Network":
        """A network that predicts the given word frequencies in every context."""
        classes, r = -(-len(counts) // CLASS_SIZE), np.random.default_rng(7)
        padded = np.zeros(classes * CLASS_SIZE)
        padded[:len(counts)] = counts + 0.5
        share = (padded / padded.sum()).reshape(classes, CLASS_SIZE)

        def small(*shape: int) -> np.ndarray:
            return r.normal(0, 0.1, shape).astype(np.float32)

        with np.errstate(divide="ignore"):
            within = np.maximum(np.log(share / share.sum(1, keepdims=True)), -60)
        net = cls(small(len(padded), 3 * HIDDEN), small(HIDDEN, 3 * HIDDEN),
                  np.zeros((HIDDEN + 1, classes), dtype=np.float32),
                  np.zeros((classes, HIDDEN + 1, CLASS_SIZE), dtype=np.float32))
        net.classes[-1], net.members[:, -1] = np.log(share.sum(1)), within
        return net

    def run(self, inputs: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gated updates over steps x lanes of inputs; returns the new states and what the backward pass needs.

        Arrays are steps x units x lanes, which keeps each gate contiguous.
        """
        x = np.ascontiguousarray(self.table[inputs].transpose(0, 2, 1))
        goes_on = (inputs != END).astype(np.float32)[:, None]  # a new document starts afresh
        before, states = (np.empty((len(x), HIDDEN, x.shape[2]), dtype=np.float32) for _ in range(2))
        from_state, recurrent = np.empty_like(x), np.ascontiguousarray(self.recurrent.T)
        gates, candidates = x[:, :2 * HIDDEN], from_state[:, 2 * HIDDEN:]
        np.negative(gates, out=gates)
        for on, old, u, gate, keep, reset, new, candidate, state in zip(
                goes_on, before, from_state, gates, gates[:, :HIDDEN], gates[:, HIDDEN:], x[:, 2 * HIDDEN:], candidates, states):
            np.multiply(h, on, out=old)
            np.matmul(recurrent, old, out=u)
            gate -= u[:2 * HIDDEN]
            np.exp(gate, out=gate)
            gate += 1
            np.reciprocal(gate, out=gate)
            np.multiply(reset, candidate, out=state)
            new += state
            np.tanh(new, out=new)
            np.subtract(old, new, out=state)
            state *= keep
            state += new
            h = state
        return states, before, x, candidates

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None):
        """Natural log probability of each target.

        With ``gradient``, sets its output layers to those of the mean loss and returns that of the states.
        """
        kind = targets // CLASS_SIZE
        order = np.argsort(kind.astype(np.int16), kind="stable")
        result = np.empty(len(order) if gradient is None else states.shape, dtype=np.float32)
        if gradient is not None:
            gradient.members[...] = 0
        at_once = ROWS_AT_ONCE if gradient is None else max(1, len(order))
        for i in range(0, len(order), at_once):
            rows = order[i:i + at_once]
            inputs = np.ones((len(rows), HIDDEN + 1), dtype=np.float32)
            inputs[:, :HIDDEN] = states[rows]
            result[rows] = self._of_sorted(inputs, kind[rows], targets[rows] % CLASS_SIZE, gradient)
        return result

    def _of_sorted(self, states: np.ndarray, kind: np.ndarray, member: np.ndarray, gradient: "Network | None"):
        """``log_probabilities`` of rows in order of their class."""
        starts = np.flatnonzero(np.diff(kind, prepend=-1))
        groups = list(zip(kind[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(kind)]))
        logits = np.empty((len(kind), CLASS_SIZE), dtype=np.float32)
        for c, i, j in groups:
            np.dot(states[i:j], self.members[c], out=logits[i:j])
        by_class, within = states @ self.classes, logits
        class_logs, class_total = _log_softmax(by_class, kind, gradient is not None)
        logs, total = _log_softmax(within, member, gradient is not None)
        if gradient is None:
            return class_logs + logs
        # Rows are divided by their totals where they are narrow: as states, not as words.
        class_share, share = (1 / (t * len(kind))[:, None] for t in (class_total, total))
        np.matmul((states * class_share).T, by_class, out=gradient.classes)
        back, shared = np.empty((len(kind), HIDDEN), dtype=np.float32), states * share
        weights = self.members[:, :HIDDEN].transpose(0, 2, 1)
        for c, i, j in groups:
            np.dot(shared[i:j].T, within[i:j], out=gradient.members[c])
            np.dot(within[i:j], weights[c], out=back[i:j])
        return back * share + (by_class @ self.classes[:HIDDEN].T) * class_share


def _log_softmax(x: np.ndarray, targets: np.ndarray, with_error: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each row's target and the row's total; overwrites ``x``.

    With ``with_error``, ``x`` becomes the gradient of each row's loss times the row's total.
    """
    rows = np.arange(len(x))
    chosen, parts = x[rows, targets], np.exp(x, out=x)  # states lie in (-1, 1), which keeps x small
    total = parts @ np.ones(x.shape[1], dtype=x.dtype)
    if with_error:
        parts[rows, targets] -= total
    return chosen - np.log(total), total


class Lanes:
    """Documents laid side by side in lanes of near-equal length, longest lane first."""

    def __init__(self, documents: list[np.ndarray], lanes: int = LANES):
        heap, placed = [(0, k) for k in range(min(lanes, len(documents)))], [[] for _ in range(lanes)]
        for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
            length, k = heapq.heappop(heap)
            placed[k].append(i)
            heapq.heappush(heap, (length + len(documents[i]), k))
        lengths = sorted(heap, reverse=True)
        self.tokens = np.full((lengths[0][0], len(lengths)), -1, dtype=np.int32)
        self.owner = np.zeros(self.tokens.shape, dtype=np.int32)
        for lane, (_, k) in enumerate(lengths):
            at = 0
            for i in placed[k]:
                self.tokens[at:at + len(documents[i]), lane] = documents[i]
                self.owner[at:at + len(documents[i]), lane] = i
                at += len(documents[i])
        self.active = (self.tokens >= 0).sum(1)
        self.inputs = np.full_like(self.tokens, END)  # the word before each
        np.maximum(self.tokens[:-1], END, out=self.inputs[1:])

    def windows(self) -> Iterator[tuple[int, int, int]]:
        """First and last step and the lanes that are active throughout or in part."""
        for a in range(0, len(self.tokens), WINDOW):
            yield a, min(a + WINDOW, len(self.tokens)), int(self.active[a])


def score_tokens(net: Network, documents: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each document's word ids (each ends with ``END``), state carried throughout."""
    totals = np.zeros(len(documents))
    if not documents:
        return totals
    lanes = Lanes(documents)
    h = np.zeros((HIDDEN, lanes.tokens.shape[1]), dtype=np.float32)
    for a, b, n in lanes.windows():
        states = net.run(lanes.inputs[a:b, :n], h[:, :n])[0]
        h, tokens = states[-1], lanes.tokens[a:b, :n].ravel()
        used = tokens >= 0
        logs = net.log_probabilities(states.transpose(0, 2, 1).reshape(-1, HIDDEN)[used], tokens[used])
        totals += np.bincount(lanes.owner[a:b, :n].ravel()[used], weights=logs, minlength=len(totals))
    return totals / math.log(10)


def train_on(net: Network, documents: list[np.ndarray]) -> Network:
    """Truncated backpropagation through windows of ``WINDOW`` steps, with per-weight step sizes."""
    net = Network(*[w.copy() for w in net])
    if not documents:
        return net
    lanes = Lanes(documents, TRAINING_LANES)
    squares, grad = [np.full_like(w, FIRST_SQUARE) for w in net], Network(*[np.zeros_like(w) for w in net])
    h = np.zeros((HIDDEN, lanes.tokens.shape[1]), dtype=np.float32)

    def update(weights: np.ndarray, change: np.ndarray, square: np.ndarray) -> None:
        step = change * change
        square += step
        np.sqrt(square, out=step)
        np.divide(change, step, out=step)
        step *= LEARNING_RATE
        weights -= step

    for a, b, n in lanes.windows():
        inputs, tokens = lanes.inputs[a:b, :n], lanes.tokens[a:b, :n].ravel()
        states, before, gates, candidates = net.run(inputs, h[:, :n])
        h, used = states[-1], tokens >= 0
        outer = np.zeros((len(tokens), HIDDEN), dtype=np.float32)
        outer[used] = net.log_probabilities(states.transpose(0, 2, 1).reshape(-1, HIDDEN)[used], tokens[used], grad)
        outer = np.ascontiguousarray(outer.reshape(b - a, n, HIDDEN).transpose(0, 2, 1))
        keep, reset, new = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        # What each gate passes back for one unit of its state's gradient.
        by_new = (1 - keep) * (1 - new * new)
        by_gate = np.concatenate(((before - new) * keep * (1 - keep), by_new * candidates * reset * (1 - reset),
                                  by_new * reset), axis=1).reshape(b - a, 3, HIDDEN, n)
        goes_on, carried = (inputs != END).astype(np.float32)[:, None], np.zeros((HIDDEN, n), dtype=np.float32)
        for t in reversed(range(b - a)):
            d = outer[t]
            d += carried
            by_gate[t] *= d
            carried = (d * keep[t] + net.recurrent @ by_gate[t].reshape(3 * HIDDEN, n)) * goes_on[t]
        d_u = by_gate.reshape(b - a, 3 * HIDDEN, n).transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)
        grad.recurrent[...] = before.transpose(0, 2, 1).reshape(-1, HIDDEN).T @ d_u
        d_x = d_u.copy()
        d_x[:, 2 * HIDDEN:] = (by_new * outer).transpose(0, 2, 1).reshape(-1, HIDDEN)
        # Only the rows of words that occur in the window change.
        order = np.argsort(inputs, axis=None, kind="stable")
        ordered = inputs.ravel()[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        rows = ordered[starts]
        weights, square = net.table[rows], squares[0][rows]
        # Two floats are added at once, as the parts of a complex number.
        sums = np.add.reduceat(d_x[order].view(np.complex64), starts).view(np.float32)
        update(weights, sums, square)
        net.table[rows], squares[0][rows] = weights, square
        for weights, change, square in zip(net[1:], grad[1:], squares[1:]):
            for i in range(0, len(weights), CLASSES_AT_ONCE):
                update(*(w[i:i + CLASSES_AT_ONCE] for w in (weights, change, square)))
    return net


class Model(NamedTuple):
    """Everything a task needs to score texts; its size does not grow with the corpus."""

    words: pa.Array
    network: Network

    def encode(self, words: pa.Array | list[bytes], ends: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids in the network with ``END`` after each text, and the hashes of words without a place of their own.

        ``ends`` has the number of words up to each text's end; without it the words are one text.
        """
        words = pa.array(words, pa.binary())
        places = pc.index_in(words, value_set=self.words)
        hashes = word_hashes(words.filter(places.is_null()))
        ids = places.fill_null(-1).to_numpy() + np.int32(FIRST_WORD)
        ids[ids < FIRST_WORD] = 1 + hashes % GROUPS
        return np.insert(ids, [len(ids)] if ends is None else ends, END), hashes

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``encode`` of whole texts, and where each text starts among the ids."""
        words, ends = words_of(texts)
        ids, hashes = self.encode(words, ends)
        return ids, hashes, np.concatenate(([0], ends[:-1] + np.arange(1, len(ends))))


def held_out(id_col: Column | str = "doc_id") -> Column:
    """One seventh of the ids, by checksum, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _average(nets: DataFrame) -> np.ndarray | None:
    """Weighted mean of the partitions' weights, each piece of them by itself.

    Groups of partitions are averaged first and their means after that, so no
    task holds a piece of every partition's network.
    """
    def mean(frame: pd.DataFrame) -> pd.DataFrame:
        total = frame["weight"].sum()
        sums = sum(np.frombuffer(w, dtype=np.float32) * (n / total) for w, n in zip(frame["weights"], frame["weight"]))
        return pd.DataFrame({"piece": frame["piece"][:1], "weight": [total], "weights": [sums.astype(np.float32).tobytes()]})

    schema = "piece int, weight double, weights binary"
    groups = nets.groupBy("piece", F.floor(F.col("part") / NETWORKS)).applyInPandas(mean, schema)
    rows = groups.groupBy("piece").applyInPandas(mean, schema).toPandas()  # one network in all
    return np.frombuffer(b"".join(rows.sort_values("piece")["weights"]), dtype=np.float32) if len(rows) else None


def train(training: DataFrame, frequent: dict[bytes, int], groups: np.ndarray, documents: int) -> Model:
    """The model after ``ROUNDS`` rounds, which together train on every training document once.

    ``groups`` has the tokens of each group of the words that are not ``frequent``.
    """
    top = sorted(frequent, key=lambda w: (-frequent[w], w))
    counts = np.array([documents, *groups, *(frequent[w] for w in top)], float)
    model = Model(pa.array(top, pa.binary()), Network.start(counts))
    for turn in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            net, held, size, seen = model.network, [], 0, 0
            for portion in portions(batches):
                ids, _, starts = model.encode_texts(portion["text"])
                for text in np.split(ids, starts[1:]):
                    held.append(text)
                    size += len(text)
                    if size >= TOKENS_AT_ONCE // 8:
                        net, held, seen, size = train_on(net, held), [], seen + size, 0
            net, seen = train_on(net, held), seen + size
            if seen:
                flat = np.concatenate([w.ravel() for w in net])
                pieces = [flat[i:i + PIECE].tobytes() for i in range(0, len(flat), PIECE)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()] * len(pieces), pa.int32()), pa.array(range(len(pieces)), pa.int32()),
                     pa.array([float(seen)] * len(pieces)), pa.array(pieces, pa.binary())], ["part", "piece", "weight", "weights"])

        part = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        flat = _average(part.mapInArrow(learn, "part int, piece int, weight double, weights binary"))
        if flat is not None:
            ends = np.cumsum([w.size for w in model.network])[:-1]
            model = model._replace(network=Network(*[f.reshape(w.shape).copy() for f, w in
                                                     zip(np.split(flat, ends), model.network)]))
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every text under the recurrent model and under word counts.

    ``docs`` has ``doc_id`` and ``text``; a NULL text is empty and has one
    token, the end.  Returns ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``, one row per input row.  ``base_score``
    uses counts plus one of the training tokens; ``n_known`` tokens occur there.
    """
    docs = docs.select("doc_id", "text", held_out().alias("held_out"))
    training = docs.where("NOT held_out")
    counts = word_counts(training)
    documents = training.count()
    size = counts.agg(F.sum("n"), F.count("*")).first()
    # The end of each text is a token of its own, the most frequent word of all.
    total, distinct = (size[0] or 0) + documents, size[1] + (documents > 0)
    is_frequent = F.col("word").isNotNull() & (F.col("n") >= FREQUENT_SHARE * total)
    frequent = {bytes(r.word): r.n for r in counts.where(is_frequent)
                .select("word", "n").collect()}  # at most 1 / FREQUENT_SHARE words
    tokens_in, words_in = np.zeros(GROUPS), np.zeros(GROUPS)
    for r in (counts.where(~is_frequent).groupBy(F.pmod("hash", F.lit(GROUPS)).alias("group"))
                    .agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()):  # at most GROUPS rows
        tokens_in[r.group], words_in[r.group] = r.n, r.words
    model = train(training, frequent, tokens_in, documents)
    # What each word of the network adds to ``base_score`` before the division; a group's words are looked up later.
    known = np.zeros(FIRST_WORD + len(model.words))
    known[END] = math.log10(documents + 1)
    known[FIRST_WORD:] = [math.log10(frequent[w] + 1) for w in model.words.to_pylist()]
    # What a word's share of its group adds to ``score``, likewise.
    in_group = np.zeros(len(known))
    in_group[1:FIRST_WORD] = -np.log10(tokens_in + words_in + 1)
    shared = docs.sparkSession.sparkContext.broadcast((model, known, in_group))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, in_group = shared.value

        def finish(rows: list[pa.RecordBatch], tokens: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(rows)
            scores = score_tokens(model.network, tokens) + table["in_group"].to_numpy()
            return iter(table.drop_columns("in_group").append_column("score", pa.array(scores)).to_batches())

        rows, tokens, held = [], [], 0
        for portion in portions(batches):
            ids, rest, starts = model.encode_texts(portion["text"])
            sizes = np.diff(starts, append=len(ids))
            others = np.add.reduceat((ids > END) & (ids < FIRST_WORD), starts, dtype=np.int64)
            rows.append(pa.RecordBatch.from_pydict({
                "doc_id": portion["doc_id"], "held_out": portion["held_out"], "n_tokens": sizes,
                "known": sizes - others - (not documents), "log_counts": np.add.reduceat(known[ids], starts),
                "rest": pa.ListArray.from_arrays(np.cumsum([0, *others]).astype(np.int32), rest),
                "in_group": np.add.reduceat(in_group[ids], starts)}))
            tokens += np.split(ids, starts[1:])
            held += len(ids)
            if held >= TOKENS_AT_ONCE:
                yield from finish(rows, tokens)
                rows, tokens, held = [], [], 0
        if rows:
            yield from finish(rows, tokens)

    scored = written(docs.select(F.col("doc_id").cast("long"), "text", "held_out")
                         .mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, known long, log_counts double, "
                                            "rest array<bigint>, score double")
                         .withColumn("row", F.monotonically_increasing_id()), "scores")
    looked_up = (scored.select("row", F.explode("rest").alias("hash")).join(counts.select("hash", "n"), "hash")
                       .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    base = (F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0))
            - F.col("n_tokens") * math.log10(total + distinct + 1))
    return scored.drop("rest").join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("more_logs", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document; one in seven is held out from training."""
    return score_documents(read_documents(spark, root))
