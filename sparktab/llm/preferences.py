"""Preference pairs as one prompt and two masked completions.

A chosen and a rejected conversation share their first turns.  The longest
common prefix of turns is rendered and encoded once as the prompt; what
follows in either becomes a completion whose mask marks the tokens to learn
from: the assistant's own words, not the headers or the user's turns.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.llm.tokens import read_tokenizer

END = "<|endoftext|>"
FIELDS = ("prompt string, chosen string, rejected string, prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<int>, "
          "rejected_ids array<int>, rejected_mask array<int>")

Turn = tuple[str, str]


def segments(turns: list[Turn], learned_role: str) -> Iterator[tuple[str, int, bool]]:
    """Rendered parts of some turns, each with 1 if it is learned from, and whether it ends the turn."""
    for role, text in turns:
        yield f"<|{role}|>\n", 0, False
        yield text, int(role == learned_role), False
        yield END, int(role == learned_role), True


def common_turns(chosen: list[Turn], rejected: list[Turn]) -> int:
    """Number of first turns that both conversations have."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # a turn's text can't end the turn: control tokens in it stay plain text
    return tokenizer


def format_pairs(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected", learned_role: str = "assistant",
                 tokenizer_path: str | None = None) -> DataFrame:
    """``pairs`` with the two conversations replaced by the columns of ``FIELDS``.

    A conversation is an array of structs (role, text) in order; a null one is
    empty, a null role or text an empty string.  Equal conversations are all
    prompt and have empty completions.  Each mask has one entry a token.
    ``tokenizer_path`` defaults to the byte-level file in the folder that
    ``TOKENIZER_DIR`` names.
    """
    definition = pairs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    made = T.StructType.fromDDL(FIELDS)
    kept = [c for c in pairs.columns if c not in (chosen_col, rejected_col, *made.names)]
    texts, ids = pa.string(), pa.list_(pa.int32())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)

        def encoded(parts: list[tuple[str, int, bool]]) -> tuple[str, list[int], list[int]]:
            plain = tokenizer.encode_batch_fast([p for p, _, _ in parts], add_special_tokens=False)
            found = [([tokenizer.token_to_id(END)] if ends else e.ids, learned) for e, (_, learned, ends) in zip(plain, parts)]
            return "".join(p for p, _, _ in parts), [i for own, _ in found for i in own], [learned for own, learned in found for _ in own]

        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch, out = whole.slice(first, 256), []
                for pair in zip(batch.column(len(kept)).to_pylist(), batch.column(len(kept) + 1).to_pylist()):
                    chosen, rejected = ([(t["role"] or "", t["text"] or "") for t in turns or () if t] for turns in pair)
                    shared = common_turns(chosen, rejected)
                    prompt, prompt_ids, _ = encoded(list(segments(chosen[:shared], learned_role)))
                    (good, *good_ids), (bad, *bad_ids) = (encoded(list(segments(turns[shared:], learned_role))) for turns in (chosen, rejected))
                    out.append((prompt, good, bad, prompt_ids, *good_ids, *bad_ids))
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *(pa.array(c, t) for c, t in zip(zip(*out), [texts] * 3 + [ids] * 5))],
                                                 names=[*kept, *made.names])

    turns = "array<struct<role:string,text:string>>"
    return pairs.select(*[F.col(c) for c in kept], F.col(chosen_col).cast(turns).alias("_first"), F.col(rejected_col).cast(turns).alias("_second")).mapInArrow(
        rows, T.StructType([*[pairs.schema[c] for c in kept], *made.fields]))
