"""Turn conversations into token sequences with a loss mask for chat training.

Turn boundaries are reserved token ids, spliced between separately encoded segments, so no
text can imitate one. Control strings that occur in a text are escaped as well, so that the
printed form is as unambiguous as the tokens. The mask marks what the assistant says.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
_SEGMENTS = "struct<role:array<int>,text:array<int>>"
_SEQUENCE = "struct<tokens:array<int>,mask:array<boolean>>"
_INTS = pa.list_(pa.int32())
_READ = ("struct<turns:array<struct<role:string,text:string>>,learned:array<string>,"
         "formatted_chars:bigint>")
_READ_ARROW = pa.struct([
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ("learned", pa.list_(pa.string())), ("formatted_chars", pa.int64())])
_TOKENIZERS: dict[str, Tokenizer] = {}


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more into what looks escaped already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _tokenizer(name: str) -> Tokenizer:
    if name not in _TOKENIZERS:
        _TOKENIZERS[name] = Tokenizer.from_file(SparkFiles.get(name))
        _TOKENIZERS[name].encode_special_tokens = True
    return _TOKENIZERS[name]


def _encoder(name: str):
    @F.arrow_udf(_SEGMENTS)
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        columns = []
        for column in (roles, texts):
            ids: list[np.ndarray] = []
            # The tokenizer's results take far more memory than the ids, so few exist at a time.
            for at in range(0, len(column), 64):
                parts = [escape(t or "") for t in column[at:at + 64].to_pylist()]
                done = _tokenizer(name).encode_batch(parts, add_special_tokens=False)
                ids += [np.array(d.ids, np.int32) for d in done]
            columns.append(pa.array(ids, _INTS))
        return pa.StructArray.from_arrays(columns, ["role", "text"])

    return encode


def assemble(turns: list[dict], reserved: tuple[int, int, int], speaker: list[int]
             ) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of a conversation and the mask over the texts of one speaker.

    Each turn is start, role, separator, text, end. The mask is the running sum of +1 where
    a text to learn begins and -1 where it ends.
    """
    start, separator, end = reserved
    parts, change, at = [], [], 0
    for turn in turns:
        parts += [[start], turn["role"], [separator], turn["text"], [end]]
        begin = at + 2 + len(turn["role"])
        at = begin + len(turn["text"]) + 1
        if turn["role"] == speaker:
            change += [(begin, 1), (at - 1, -1)]
    steps = np.zeros(at + 1, np.int64)
    for place, step in change:
        steps[place] += step
    return np.concatenate([np.asarray(p, np.int32) for p in parts]), np.cumsum(steps[:-1]) > 0


def _assembler(name: str, reserved: tuple[int, int, int], speaker: str):
    @F.arrow_udf(_SEQUENCE)
    def build(conversations: pa.Array) -> pa.Array:
        own = _tokenizer(name).encode(speaker, add_special_tokens=False).ids
        built = [assemble(turns.as_py(), reserved, own) for turns in conversations]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in built], _INTS), pa.array([m for _, m in built], pa.list_(pa.bool_()))],
            ["tokens", "mask"])

    return build


def format_conversations(turns: DataFrame, vocabulary: str, *, speaker: str = "assistant"
                         ) -> DataFrame:
    """One row per conversation of a (conv_id, turn, role, text) table: conv_id, tokens, mask.

    ``vocabulary`` is the path of a byte-level BPE ``tokenizer.json``; the three reserved
    ids follow its last id. Turns are ordered by number, null first; turns with the same
    number by role, then text. Repeated rows are separate turns. A null role or text counts
    as empty. Rows without conv_id form one conversation. Other columns are not read.

    Texts are encoded before turns meet, so only the assembly needs a whole conversation in
    one task; it is one training example and one row.
    """
    turns.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    first = Tokenizer.from_file(vocabulary).get_vocab_size()
    encoded = turns.select("conv_id", "turn", "role", "text",
                           _encoder(name)("role", "text").alias("ids"))
    turn = F.struct("turn", "role", F.xxhash64("text").alias("tie"), "ids")
    grouped = encoded.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    built = _assembler(name, (first, first + 1, first + 2), speaker)(F.col("turns.ids"))
    return grouped.select("conv_id", built.alias("built")).select("conv_id", "built.*")


def read_conversations(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Read turns and learned texts back from tokens and mask.

    Returns conv_id, ``turns`` (role and text), ``learned`` (the texts under the mask) and
    ``formatted_chars`` (length of the printed form with its control strings).
    """
    formatted.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.arrow_udf(_READ)
    def read(tokens: pa.Array, masks: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(name)
        start = tokenizer.get_vocab_size()
        out = []
        for ids, mask in zip(tokens, masks, strict=True):
            ids = ids.values.to_numpy()
            mask = mask.values.to_numpy(zero_copy_only=False)
            cut = np.flatnonzero(ids >= start)
            pieces = [ids[a + 1:b] for a, b in zip(cut, cut[1:], strict=False)]
            edge = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
            learned = [ids[a:b] for a, b in zip(edge[::2], edge[1::2], strict=True)]
            texts = tokenizer.decode_batch([*pieces, *learned], skip_special_tokens=False)
            printed = sum(map(len, texts[:len(pieces)])) + sum(len(CONTROLS[i - start]) for i in ids[cut])
            texts = [unescape(t) for t in texts]
            # Between its three marks, each turn has a role and a text; then the next begins.
            turns = [{"role": r, "text": t} for r, t in
                     zip(texts[0:len(pieces):3], texts[1:len(pieces):3], strict=True)]
            out.append({"turns": turns, "learned": texts[len(pieces):], "formatted_chars": printed})
        return pa.array(out, _READ_ARROW)

    back = formatted.select("conv_id", read("tokens", "mask").alias("back"))
    return back.select("conv_id", "back.*")


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Format conversations and summarise, per conversation, what can be read back.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    back = read_conversations(format_conversations(turns, vocabulary), vocabulary)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"),
                       F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
