"""Token counting with published tokenizer vocabulary files."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill.llm.texts import rebatch_by_bytes
from candlemill.operators.summing import Batches

# Pre-tokenization regex for byte-level BPE; rank files do not include one.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_VOCABULARY_BYTES = 64 << 20

TokenCounter = Callable[[str], int]


def _load_tiktoken(content: bytes) -> TokenCounter:
    import tiktoken

    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def _load_huggingface(content: bytes) -> TokenCounter:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> TokenCounter:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


# Loaders import lazily, so each library is only required when its file format is used.
_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer vocabulary file. Its content is broadcast, so executors need no local copy."""

    name: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        path = Path(path)
        if path.suffix not in _LOADERS or path.stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is not a vocabulary file ({', '.join(_LOADERS)})")
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The file name and content hash, so counts from different revisions are never combined."""
        return f"{self.name}@{sha256(self.content).hexdigest()[:12]}"


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Count the tokens in each document, returning one row per input row and vocabulary.

    The output has ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``; other columns
    are dropped. Text is not truncated, and null text has zero tokens. No special tokens are added,
    and special token strings in the input are treated as ordinary text.
    """
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(
        {
            vocab.version: (Path(vocab.name).suffix, vocab.content)
            for vocab in vocabularies
        }
    )

    def count_partition_tokens(batches: Batches) -> Batches:
        counters = {
            version: _LOADERS[suffix](data)
            for version, (suffix, data) in broadcast_vocabs.value.items()
        }
        for batch in rebatch_by_bytes(batches):
            texts = batch["text"].fill_null("").to_pylist()
            metadata = batch.drop_columns("text")
            for version, counter in counters.items():
                counts = pa.array(map(counter, texts), pa.int64())
                with_tokenizer = metadata.append_column(
                    "tokenizer", pa.repeat(version, len(metadata))
                )
                yield with_tokenizer.append_column("n_tokens", counts)

    texts = docs.select(col("doc_id").cast("long"), "source", "lang", "text")
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    return texts.mapInArrow(count_partition_tokens, schema)
