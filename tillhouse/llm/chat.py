"""Format conversations for training, with a loss mask aligned by character offsets.

Each conversation is rendered in full and tokenized once, so its token IDs match those seen at inference time.
The character spans of the trained turns are then mapped to tokens by binary search over the token offsets.
"""

import functools
import itertools
import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Encoding, Tokenizer

from tillhouse.llm.batches import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    rows_of,
    text_or_empty,
    to_batches,
)
from tillhouse.llm.tokens import load_tokenizer

TURNS_PER_SECTION = 4_096
CHARS_PER_PART = 1 << 20

Turn = tuple[str, str]

_FORMATTED_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("section", pa.int64()),
        ("part", pa.int32()),
        ("text", pa.string()),
        ("input_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `begin`, its role, `says`, its text and `end`. Each marker is a single special token.

    Content is escaped to prevent injection of markers or `reserved` strings: a backslash is inserted after the
    first character of each occurrence, and literal backslashes are doubled.
    """

    begin: str = "<turn>"
    says: str = "<says>"
    end: str = "</turn>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        if any(
            len(token) < 2 or "\\" in token for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The three strings that delimit a turn."""
        return self.begin, self.says, self.end

    @functools.cached_property
    def _needs_backslash(self) -> re.Pattern:
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in (*self.markers, *self.reserved)
        ]
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """A form of the text that holds no control string."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of `escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Render a conversation as one string, and return it with the character span of each turn's text."""
        fragments, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.begin}{self.escape(role)}{self.says}"
            body = self.escape(text)
            spans.append((offset + len(header), offset + len(header) + len(body)))
            fragments += [header, body, self.end]
            offset = spans[-1][1] + len(self.end)
        return "".join(fragments), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a string produced by `render` back into turns."""
        turns = (
            turn.removeprefix(self.begin).split(self.says)
            for turn in rendered.split(self.end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


@functools.lru_cache(maxsize=1)
def chat_tokenizer(path: str, template: ChatTemplate) -> tuple[Tokenizer, ChatTemplate]:
    """Return a tokenizer with the template's markers added, and a template reserving its existing special tokens."""
    tokenizer = load_tokenizer(path)
    special_tokens = [
        token.content
        for token in tokenizer.get_added_tokens_decoder().values()
        if token.special
    ]
    tokenizer.add_special_tokens(list(template.markers))
    return tokenizer, replace(template, reserved=(*template.reserved, *special_tokens))


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    *,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    train_end_marker: bool = True,
    section_turns: int = TURNS_PER_SECTION,
    part_chars: int = CHARS_PER_PART,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into `conv_id`, `text`, `input_ids` and `loss_mask`.

    The mask covers the text of `trained_roles` turns and, if `train_end_marker` is set, their end markers. A
    typical conversation produces one row, with `section` and `part` both 0. A very long one is distributed across
    tasks in sections of `section_turns` turn numbers, and a section longer than `part_chars` characters is split
    at turn boundaries into consecutive parts. Markers are standalone tokens, so concatenating a conversation's
    rows gives the same text and token IDs as the unsplit conversation.

    A null role or text is treated as empty. Turns are sorted by number, nulls last, then by role and text.
    Duplicate rows are preserved. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    end_marker_chars = len(template.end) if train_end_marker else 0

    def encode_part(part: list[Turn]) -> tuple[str, np.ndarray, np.ndarray]:
        tokenizer, safe_template = chat_tokenizer(tokenizer_path, template)
        text, spans = safe_template.render(part)
        encoding = tokenizer.encode(text, add_special_tokens=False)
        loss_spans = [
            (start, end + end_marker_chars)
            for (role, _), (start, end) in zip(part, spans)
            if role in trained_roles
        ]
        return text, np.array(encoding.ids, np.int32), loss_mask(encoding, loss_spans)

    def format_rows(batches: Batches) -> Iterator[tuple]:
        rows = itertools.chain.from_iterable(
            map(rows_of, rebatch_by_bytes(batches, "text"))
        )
        for section_key, section_rows in itertools.groupby(rows, itemgetter(0, 1)):
            for part_index, part in enumerate(
                _split_into_parts((row[2:] for row in section_rows), part_chars)
            ):
                yield *section_key, part_index, *encode_part(part)

    def format_partition(batches: Batches) -> Batches:
        return to_batches(
            format_rows(batches),
            _FORMATTED_SCHEMA,
            lambda row: len(row[3]) + 5 * len(row[4]),
        )

    utf8_columns = [
        make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    ]
    sections_df = turns_df.select(
        "conv_id", section_of_turn(section_turns), "turn", *utf8_columns
    )
    partitioned_df = sections_df.repartition("conv_id", "section")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "section", "turn", "role", "text"
    )
    return map_batches(
        sorted_df.drop("turn"), format_partition, from_arrow_schema(_FORMATTED_SCHEMA)
    )


def section_of_turn(section_turns: int = TURNS_PER_SECTION) -> Column:
    """Compute the `section` index from `turn`. Null turn numbers are assigned to the last section."""
    section_start = col("turn") - pmod("turn", lit(section_turns))
    return coalesce(
        call_function("div", section_start, lit(section_turns)), lit(2**63 - 1)
    ).alias("section")


def loss_mask(encoding: Encoding, spans: Iterable[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the tokens that overlap any of the character spans, which must be in ascending order."""
    token_indices = range(len(encoding))
    mask = np.zeros(len(token_indices), bool)
    first = 0
    for start, end in spans:
        if start < end:
            first = bisect_right(
                token_indices,
                start,
                lo=first,
                key=lambda i: encoding.token_to_chars(i)[1],
            )
            stop = bisect_left(
                token_indices,
                end,
                lo=first,
                key=lambda i: encoding.token_to_chars(i)[0],
            )
            mask[first:stop] = True
    return mask


def _split_into_parts(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    part, length = [], 0
    for role, text in turns:
        if part and length >= part_chars:
            yield part
            part, length = [], 0
        part.append((role, text))
        length += len(role) + len(text) + 1
    yield part
