"""Weighted lexicon matching with Aho-Corasick, after normalizing common obfuscations."""

import re
import unicodedata
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import ahocorasick

# Maps Cyrillic and Greek homoglyphs to Latin letters.
_HOMOGLYPHS = str.maketrans(
    "АВСЕНІЈКМОРЅТХУасԁеһіјорԛѕԝху" + "ΑΒΕΗΙΚΜΝΟΡΤΧΥΖαεικορτυνχ",
    "ABCEHIJKMOPSTXYacdehijopqswxy" + "ABEHIKMNOPTXYZaeikoptuvx",
)
# Maps leetspeak digits and symbols to letters.
_LEETSPEAK_MAP = str.maketrans("013457@$", "oieastas")
_LEETSPEAK_RUN = re.compile(r"[013457@$]+")
_COMBINING_ACCENTS = range(0x300, 0x370)


class _NormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        character = chr(_HOMOGLYPHS.get(code_point, code_point))
        category = unicodedata.category(character)
        if category == "Cf" or code_point in _COMBINING_ACCENTS:
            self[code_point] = None
        elif category[0] in "LMN" or character in "@$":
            self[code_point] = character.lower()[0]
        else:
            self[code_point] = " "
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()


def folded_words(text: str) -> list[str]:
    """Split text into lowercase words, normalizing homoglyphs and leetspeak.

    Invisible characters are removed, and full-width or styled letters become plain ones. Digits
    are decoded only next to a letter, and ``@`` and ``$`` only before one. Accented letters are
    preserved because they distinguish words.
    """
    normalized = unicodedata.normalize("NFKC", text).translate(_NORMALIZATION_TABLE)
    return _LEETSPEAK_RUN.sub(_decode_leetspeak, normalized).split()


def _decode_leetspeak(match: re.Match) -> str:
    run, text, (start, end) = match[0], match.string, match.span()
    if text[end : end + 1].isalpha():
        return run.translate(_LEETSPEAK_MAP)
    if start and text[start - 1].isalpha():
        return run.rstrip("@$").translate(_LEETSPEAK_MAP).ljust(len(run))
    return run.replace("@", " ").replace("$", " ")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases within which matches are ignored.

    Terms and phrases match on word boundaries. A trailing ``*`` makes the last word a prefix
    match.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()


class Matcher:
    """Matches all terms and exceptions in a single pass using one automaton."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        entries = [
            *sorted(lexicon.weights.items()),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]
        patterns = [(self._key(term), term, weight) for term, weight in entries]
        # "1" normalizes to "i" but may mean "l", so also index each term with "l" replaced by "i".
        variants = [
            (key.replace("l", "i"), term, weight) for key, term, weight in patterns
        ]
        for key, term, weight in variants + patterns:
            if key.strip():
                self._automaton.add_word(key, (len(key), term, weight))
        self._automaton.make_automaton()

    @staticmethod
    def _key(term: str) -> str:
        return " " + " ".join(folded_words(term)) + ("" if term.endswith("*") else " ")

    def hits(self, words: list[str]) -> list[tuple[float, str]]:
        """Return (weight, term) for the highest-weighted match starting at each word.

        Matches contained in an exception phrase are ignored.
        """
        if not len(self._automaton):
            return []
        matches, exception_ends = [], {}
        for end, (length, term, weight) in self._automaton.iter(f" {' '.join(words)} "):
            if weight is None:
                exception_ends.update(dict.fromkeys(range(end - length, end), end))
            else:
                matches.append((weight, term, end - length, end))
        best_match_by_start = {
            start: (weight, term)
            for weight, term, start, end in sorted(matches)
            if exception_ends.get(start, -1) < end
        }
        return list(best_match_by_start.values())
