"""Fill-in-the-middle (FIM) examples: move the middle of a text to the end to train infilling.

See Bavarian et al., "Efficient training of language models to fill in the middle", 2022. Texts are
rearranged as seekable frames, so at most two frames per text are recompressed. Split points and
formats depend only on the seed and ``doc_id``, and no shuffle is required.
"""

from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    substring,
)

from recolake.llm.frames import (
    FRAMES_ARROW_TYPE,
    FRAME_CHARS,
    FRAMES_SCHEMA,
    FrameCodec,
    FramedText,
    as_frames_array,
    concat_framed_texts,
)
from recolake.session import apply_default_settings

# Order of the prefix (0), middle (1) and suffix (2) segments in each FIM format.
_SEGMENT_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

_EXAMPLE_SCHEMA = f"n bigint, form string, prefix_chars bigint, middle_chars bigint, output {FRAMES_SCHEMA}"
_EXAMPLE_ARROW_TYPE = pa.struct(
    {
        "n": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": FRAMES_ARROW_TYPE,
    }
)


@dataclass(frozen=True)
class InfillingSettings:
    """FIM settings: the percentage of texts to transform, and of those to emit suffix-first.

    ``markers`` are the sentinels that precede the prefix, middle and suffix. They must not contain
    or overlap each other, since that would make examples ambiguous to parse.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    frame_chars: int = FRAME_CHARS

    def __post_init__(self) -> None:
        for (i, marker), (j, other_marker) in product(
            enumerate(self.markers), repeat=2
        ):
            overlaps = any(
                other_marker.startswith(marker[offset:])
                for offset in range(1, len(marker))
            )
            if overlaps or (i != j and marker in other_marker):
                raise ValueError(
                    f"the markers {marker!r} and {other_marker!r} cannot be told apart"
                )


def _seeded_random_values(seed: int) -> Column:
    """Derive four 32-bit pseudorandom values from the SHA-256 of ``<seed>:<doc_id>``."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    digest = sha2(concat(lit(f"{seed}:"), doc_id), 256)
    hex_chunks = (substring(digest, 8 * i + 1, 8) for i in range(4))
    return array(*(conv(chunk, 16, 10).cast("bigint") for chunk in hex_chunks))


class _InfillingCodec:
    """Task-local encoder and decoder for FIM examples."""

    def __init__(self, settings: InfillingSettings):
        self.settings = settings
        self.codec = FrameCodec(settings.frame_chars)
        self._markers = [self.codec.pack(marker) for marker in settings.markers]

    def example(self, text: FramedText, random_values: list[int]) -> tuple:
        *split_rands, sample_rand, form_rand = random_values
        is_sampled = text.length > 0 and sample_rand % 100 < self.settings.percent
        if not is_sampled or self.codec.find(text, self.settings.markers):
            return text.length, "plain", None, None, tuple(text)
        form = "spm" if form_rand % 100 < self.settings.suffix_first_percent else "psm"
        middle_start, middle_end = split_points = sorted(
            value % (text.length + 1) for value in split_rands
        )
        segments = self.codec.split(text, split_points)
        output = concat_framed_texts(
            [
                parts[i]
                for i in _SEGMENT_ORDERS[form]
                for parts in (self._markers, segments)
            ]
        )
        return text.length, form, middle_start, middle_end - middle_start, tuple(output)

    def original(self, output: FramedText, form: str | None) -> FramedText:
        if form not in _SEGMENT_ORDERS:
            return output
        markers = [self.settings.markers[i] for i in _SEGMENT_ORDERS[form]]
        marker_offsets = self.codec.find(output, markers)
        split_points = [
            marker_offsets.get(marker, -1) + side * len(marker)
            for marker in markers
            for side in (0, 1)
        ]
        if split_points[0] != 0 or split_points != sorted(split_points):
            raise ValueError(
                f"an example of the form {form} needs the markers {markers} in order"
            )
        segments = dict(
            zip(_SEGMENT_ORDERS[form], self.codec.split(output, split_points)[2::2])
        )
        return concat_framed_texts([segments[i] for i in sorted(segments)])


def fill_in_middle(
    docs: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Split each text at two random code point offsets and move the middle segment to the end.

    ``text`` is a string or a ``FRAMES_SCHEMA`` value. Adds ``output`` (the example, as
    ``FRAMES_SCHEMA``), its ``form``, and the code point counts ``n`` (whole text), ``prefix_chars``
    and ``middle_chars``. The form is ``psm`` or ``spm`` depending on segment order; any segment may
    be empty. Texts that are not sampled, are null or empty, or contain a marker pass through as
    ``plain`` with null segment lengths. A null ``doc_id`` is hashed as an empty string.
    """
    apply_default_settings(docs.sparkSession)

    @arrow_udf(_EXAMPLE_SCHEMA)
    def build_examples(texts: pa.Array, random_values: pa.Array) -> pa.Array:
        fim_codec = _InfillingCodec(settings)
        examples = map(
            fim_codec.example, fim_codec.codec.read(texts), random_values.to_pylist()
        )
        return pa.array(list(examples), _EXAMPLE_ARROW_TYPE)

    example = build_examples("text", _seeded_random_values(settings.seed))
    return docs.withColumns(
        {field.name: example[field.name] for field in _EXAMPLE_ARROW_TYPE}
    )


def restore_text(
    output: Column | str,
    form: Column | str,
    settings: InfillingSettings = InfillingSettings(),
) -> Column:
    """Reconstruct the original text, as ``FRAMES_SCHEMA``, from a FIM example and its form.

    The example may be a string or ``FRAMES_SCHEMA``. Fails if it lacks the markers its form requires.
    """

    @arrow_udf(FRAMES_SCHEMA)
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        fim_codec = _InfillingCodec(settings)
        return as_frames_array(
            map(fim_codec.original, fim_codec.codec.read(outputs), forms.to_pylist())
        )

    return restore(output, form)
