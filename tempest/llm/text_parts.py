"""Cut texts into parts that a tokenizer treats on their own, so each distinct part is worked out once."""

from __future__ import annotations

import re

#: How some tokenizers split a normalised text: runs of letters, single digits, runs of anything else but white space.
LETTERS_DIGITS_OTHERS = r"[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
#: Texts of these characters only have no contractions, special tokens or characters that normalisation joins.
_PLAIN = re.compile(r"[\t\n\r -&(-;=-~À-ÖØ-öø-ÿ]*")
_RUNS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")


class TextParts:
    """Splits texts for a tokenizer that never joins characters across a space.

    Parts are what stands between spaces. A tokenizer that lower-cases and
    separates letters, digits and other characters takes still smaller parts,
    of which there are fewer distinct ones.
    """

    def __init__(self, tokenizer_json: str):
        self.fine = LETTERS_DIGITS_OTHERS in tokenizer_json and '"Lowercase"' in tokenizer_json

    def split(self, text: str) -> list[str]:
        if self.fine and _PLAIN.fullmatch(text):
            return _RUNS.findall(text.lower())
        return text.replace("\n", " ").split(" ")
