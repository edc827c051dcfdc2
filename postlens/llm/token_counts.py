"""Count the tokens of texts, mostly without running the tokenizer.

The vocabulary strings that the tokenizer keeps as one token are found once, before the
job.  A task counts a piece of text that is such a string as one token and lets the
tokenizer merge only the others, each distinct one once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.tasks import map_values
from postlens.llm.tokens import BEFORE_SPACED_WORD, PieceSums, load_tokenizer, read_definition, task_memory


def whole_tokens(definition: str) -> list[str]:
    """The vocabulary strings that encode alone as one token."""
    tokenizer = load_tokenizer(definition)
    strings = sorted({tokenizer.decode([i], skip_special_tokens=False) for i in tokenizer.get_vocab().values()})
    found = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, found) if len(e.ids) == 1]


def _counted_pieces(definition: str, single: list[str]) -> Callable[[list[str]], Iterator[list[int]]]:
    """A function that gives the numbers of tokens of the pieces of texts."""
    tokenizer = load_tokenizer(definition)
    merged = lambda pieces: map(len, tokenizer.encode_batch_fast(pieces, add_special_tokens=False))
    sums = PieceSums(BEFORE_SPACED_WORD.split, merged, dict.fromkeys(single, 1))
    return lambda texts: map(sums.by_piece, texts)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``n_bytes``, ``n_tokens`` and whether it is over ``limit`` tokens.

    The tokenizer file must be of the byte-level kind.  A null text is empty and has no
    tokens; repeated rows give repeated results, an empty table gives none; other columns are not read.
    """
    definition = read_definition(tokenizer_path)
    single = whole_tokens(definition)

    def make():
        key = ("counts", hash(definition))
        pieces = task_memory(key, lambda: _counted_pieces(definition, single))

        def count(text: str | None) -> tuple:
            n = sum(next(pieces([text or ""])))
            return len((text or "").encode()), n, n > limit

        return count

    return map_values(docs.select(id_col, text_col), text_col, {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}, make)
