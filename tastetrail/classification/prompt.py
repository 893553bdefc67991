"""Prompt for keyword genre classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Avoid square brackets here so that the keyword list is the only JSON array in the prompt.
INSTRUCTION = """\
Viewers of a Vietnamese video service typed the search keywords below. Where a keyword is the \
title of a film or series, give it exactly one of four genres: C-DRAMA, K-DRAMA, Action, Horror.

Origin comes first. A Chinese title is C-DRAMA and a Korean title is K-DRAMA, whatever it is \
about. Any other title is Action (including crime, superheroes and action anime) or Horror only \
if that is its main character. Fantasy or period drama is not Horror, even with a supernatural \
touch.

Abstain, by leaving the keyword out, on TV channels, people, generic terms and doubtful ones. \
If you are less than about three quarters sure, abstain: a gap is better than a wrong genre.

Ignore case and missing or wrong diacritics when you recognise a title, but echo each keyword \
unchanged, and at most once.

Answer with one JSON array and nothing else. Each element is an object with the string members \
"keyword" and "genre". If you abstain on every keyword, the array is empty.

Keywords: """


def prompt(
    keywords: Column | str = "keywords", instruction: str = INSTRUCTION
) -> Column:
    """Append the keywords to the instruction as a JSON array, leaving non-ASCII text unescaped."""
    return F.concat(F.lit(instruction), F.to_json(keywords))
