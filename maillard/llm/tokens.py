"""Token counts and token ids of whole texts, encoded in batches of distinct words.

A tokenizer that splits at white space gives a text the tokens of its words, one after
the other. ASCII white space is therefore a safe place to cut a text of any length. Each
task collects the distinct words of a batch, encodes those it has not met before in
calls of similar byte size, and reads the rest from its memory; natural text repeats its
words so often that this costs a small part of encoding every text in full.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillard.llm.batches import use_small_batches

#: Bytes of text whose words are looked up together, and bytes of words in one call of the tokenizer.
TEXT_BYTES, CALL_BYTES = 2 << 20, 1 << 16
#: Words that a Python worker remembers; further words are encoded again when they come back.
REMEMBERED_WORDS = 600_000

_mark = re.compile(rb"(?<=[a-z])([.,])(?=[ \n])")
_memories: dict[tuple, WordEncoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Remembers one value for each word: its token count or its ids as bytes."""

    def __init__(self, model: str, summarise: Callable):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker for each core
        from tokenizers import Tokenizer

        self.tokenizer, self.summarise, self.known = Tokenizer.from_str(model), summarise, {}

    def look_up(self, texts: list[bytes]) -> Iterator[Iterator]:
        """The values of the words of each text, in order."""
        for first, last in balanced(texts, TEXT_BYTES):
            words = [plain_words(t) for t in texts[first:last]]
            new = set(chain.from_iterable(words)).difference(self.known)
            self.learn(sorted(new))
            for w in words:
                yield map(self.known.__getitem__, w)
            if len(self.known) > REMEMBERED_WORDS:
                for w in new:
                    del self.known[w]

    def learn(self, words: list[bytes]) -> None:
        for first, last in balanced(words, CALL_BYTES):
            batch = words[first:last]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in batch], add_special_tokens=False)
            self.known.update(zip(batch, [self.summarise(e.ids) for e in found], strict=True))


def plain_words(text: bytes) -> list[bytes]:
    """Cut a text at ASCII white space, and before a comma or full stop that ends a word.

    The tokenizer lower-cases and starts a new token between a letter and a mark, so lower case
    and the second cut change no token and leave fewer distinct words. Special strings such as
    ``<|endoftext|>`` count in their own case only, so a text that may hold one keeps its case.
    """
    if b"<|" not in text:
        text = text.lower()
    return _mark.sub(rb" \1", text).split()


def balanced(items: list, size: int) -> Iterator[tuple[int, int]]:
    """Cut a list into runs of about the given total length, each with one item at least."""
    first = total = 0
    for k, x in enumerate(items):
        if total and total + len(x) > size:
            yield first, k
            first, total = k, 0
        total += len(x) + 1
    if first < len(items):
        yield first, len(items)


def ids_as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return np.array(ids, dtype="<u4").tobytes()


def shared_encoder(model: Broadcast, summarise: Callable) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    text = model.value
    key = (hash(text), summarise.__name__)
    if key not in _memories:
        _memories.clear()
        _memories[key] = WordEncoder(text, summarise)
    return _memories[key]


def load_model(spark: SparkSession, path: str) -> Broadcast:
    """Send the tokenizer's definition (a file of fixed size) to the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def count_tokens(docs: DataFrame, path: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) to every row.

    Texts are encoded whole, without truncation, padding or added special tokens. A null or
    empty text has 0 bytes and 0 tokens. Rows are neither merged nor dropped, so repeated rows
    stay; columns that already have one of the three names are replaced.
    """
    use_small_batches(docs.sparkSession)
    model = load_model(docs.sparkSession, path)

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(model, len)
        for batch in batches:
            yield pd.Series([sum(values) for values in encoder.look_up(batch.tolist())], dtype="int64")

    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": lengths(whole)}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
