"""Find licence notices with ordered signature rules.

A text is reduced to lower-case words.  Rules are regular expressions over those
words; each has a keyword, and is tried only where the keyword occurs.  A
detection that lies within one of a rule of higher rank is dropped, so that
"GNU Lesser General Public License" doesn't count as its parts too.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases whose every occurrence counts, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licences by label: keywords of which every match holds one, their names in running text, their short identifiers and their
#: web addresses, all as patterns over words separated by single spaces.
LICENCES = {
    "agpl-3.0": ("affero|agpl", "(gnu )?affero general public licen[cs]e( version 3( 0)?| v3( 0)?)?", "agpl( v)? ?3( 0)?( only| or later)?", "gnu org licenses agpl( 3 0)?"),
    "lgpl": ("l", "(gnu )?(lesser|library) general public licen[cs]e( version [23]( [01])?| v[23]( [01])?)?", "lgpl( v)? ?[23]( [01])?( only| or later)?", "gnu org licenses (old licenses )?lgpl( [23] [01])?"),
    "gpl-3.0": ("gpl|general public", "(gnu )?general public licen[cs]e( version 3( 0)?| v3( 0)?)", "gpl( v)? ?3( 0)?( only| or later)?", "gnu org licenses gpl( 3 0)?"),
    "gpl-2.0": ("gpl|general public", "(gnu )?general public licen[cs]e( version 2( 0)?| v2( 0)?)", "gpl( v)? ?2( 0)?( only| or later)?", "gnu org licenses old licenses gpl 2 0"),
    "gfdl": ("free documentation|gfdl|licenses fdl", "(gnu )?free documentation licen[cs]e( version 1 [123])?", "gfdl( 1 [123])?( only| or later)?", "gnu org licenses fdl"),
    "apache-2.0": ("apache", "apache( software)? licen[cs]e( version| v)? ?2( 0)?", "apache 2( 0)?", "apache org licenses license 2 0"),
    "apache-1.1": ("apache", "apache( software)? licen[cs]e( version| v)? ?1 1", "apache 1 1", "apache org licenses license 1 1"),
    "mit": ("mit|expat", "(the )?(mit|expat) licen[cs]e", "mit", "opensource org licenses? mit"),
    "mit-0": ("mit", "mit no attribution( licen[cs]e)?", "mit 0", "opensource org licenses? mit 0"),
    "bsd-2-clause": ("bsd", "(simplified|freebsd|2 clause|two clause) bsd( 2 clause)? licen[cs]e|bsd 2 clause( simplified)? licen[cs]e", "bsd 2 clause", "opensource org licenses? bsd 2 clause"),
    "bsd-3-clause": ("bsd", "(new|modified|revised|3 clause|three clause) bsd( 3 clause)? licen[cs]e|bsd 3 clause( new)? licen[cs]e", "bsd 3 clause", "opensource org licenses? bsd 3 clause"),
    "bsd-4-clause": ("bsd", "(original|4 clause|four clause) bsd( 4 clause)? licen[cs]e|bsd 4 clause licen[cs]e", "bsd 4 clause", "spdx org licenses bsd 4 clause"),
    "0bsd": ("bsd", "(zero clause|0 clause) bsd licen[cs]e|bsd zero clause licen[cs]e", "0bsd", "opensource org licenses? 0bsd"),
    "isc": ("isc|internet systems", "(the )?(isc|internet systems consortium) licen[cs]e", "isc", "opensource org licenses? isc"),
    "mpl-2.0": ("mozilla|mpl", "mozilla public licen[cs]e( version| v)? ?2( 0)?", "mpl 2( 0)?", "mozilla org mpl 2 0"),
    "mpl-1.1": ("mozilla|mpl", "mozilla public licen[cs]e( version| v)? ?1 1", "mpl 1 1", "mozilla org mpl 1 1"),
    "epl-2.0": ("eclipse|epl", "eclipse public licen[cs]e( version| v)? ?2( 0)?", "epl 2( 0)?", "eclipse org legal epl 2 0"),
    "epl-1.0": ("eclipse|epl", "eclipse public licen[cs]e( version| v)? ?1( 0)?", "epl 1( 0)?", "eclipse org legal epl v10"),
    "cddl": ("cddl|common development", "common development and distribution licen[cs]e( version)?( 1 [01])?", "cddl( 1 [01])?", "opensource org licenses? cddl( 1 0)?"),
    "eupl": ("eupl|european union", "european union public licen[cs]e( version)?( 1 [12])?", "eupl( 1 [12])?", "joinup ec europa eu( \\w+)* eupl"),
    "artistic": ("artistic", "(the )?artistic licen[cs]e( version)?( [12]( 0)?)?", "artistic [12] 0", "opensource org licenses? artistic"),
    "bsl-1.0": ("boost|bsl", "boost software licen[cs]e( version)?( 1 0)?", "bsl 1 0", "boost org license 1 0"),
    "busl-1.1": ("business source|busl|bsl11", "business source licen[cs]e( version)?( 1 1)?", "busl 1 1", "mariadb com bsl11"),
    "unlicense": ("unlicense", "(the )?unlicense", "unlicense", "unlicense org"),
    "wtfpl": ("wtfpl|what the fuck", "do what the fuck you want to public licen[cs]e", "wtfpl", "wtfpl net"),
    "zlib": ("zlib", "(the )?zlib( libpng)? licen[cs]e", "zlib", "zlib net zlib license"),
    "psf-2.0": ("python|psf", "(python software foundation|psf) licen[cs]e( agreement)?( version)?( 2)?", "psf 2 0|python 2 0", "python org( \\w+)* license"),
    "postgresql": ("postgresql", "(the )?postgresql licen[cs]e", "postgresql", "postgresql org about licence"),
    "openssl": ("openssl", "(the )?openssl licen[cs]e", "openssl", "openssl org source license"),
    "ofl-1.1": ("open font|ofl", "(sil )?open font licen[cs]e( version)?( 1 1)?", "ofl 1 1", "scripts sil org ofl"),
    "odbl": ("odbl|open database", "open database licen[cs]e( v?1 0)?", "odbl( 1 0)?", "opendatacommons org licenses odbl"),
    "ms-pl": ("microsoft public|ms pl", "microsoft public licen[cs]e", "ms pl", "opensource org licenses? ms pl"),
    "ms-rl": ("microsoft reciprocal|ms rl", "microsoft reciprocal licen[cs]e", "ms rl", "opensource org licenses? ms rl"),
    "sspl-1.0": ("server side|sspl", "server side public licen[cs]e( version)?( 1)?", "sspl 1 0", "mongodb com( \\w+)* server side public license"),
    "cc0-1.0": ("cc0|publicdomain zero", "(creative commons )?cc0( 1 0)?( universal)?( public domain dedication)?", "cc0 1 0", "creativecommons org publicdomain zero 1 0"),
    "cc-by-nc-nd": ("nd|no ?deriv", "creative commons attribution non ?commercial no ?deriv\\w*( works)?( [1234] [05])?( \\w+)? licen[cs]e", "cc by nc nd [1234] [05]", "creativecommons org licenses by nc nd"),
    "cc-by-nc-sa": ("sa|share", "creative commons attribution non ?commercial share ?alike( [1234] [05])?( \\w+)? licen[cs]e", "cc by nc sa [1234] [05]", "creativecommons org licenses by nc sa"),
    "cc-by-nc": ("nc|commercial", "creative commons attribution non ?commercial( [1234] [05])?( \\w+)? licen[cs]e", "cc by nc [1234] [05]", "creativecommons org licenses by nc"),
    "cc-by-nd": ("nd|no ?deriv", "creative commons attribution no ?deriv\\w*( works)?( [1234] [05])?( \\w+)? licen[cs]e", "cc by nd [1234] [05]", "creativecommons org licenses by nd"),
    "cc-by-sa": ("sa|share", "creative commons attribution share ?alike( [1234] [05])?( \\w+)? licen[cs]e", "cc by sa [1234] [05]", "creativecommons org licenses by sa"),
    "cc-by": ("cc|creative", "creative commons attribution( [1234] [05])?( \\w+)? licen[cs]e", "cc by [1234] [05]", "creativecommons org licenses by"),
}

#: How a licence is named, best evidence first: which part of its entry is used, the words around
#: it, and how sure a detection is.
FORMS = (
    (2, "spdx license identifier {}", 1.0),
    (3, "(https? )?(www )?{}", 0.95),
    (1, "(is |are )?(free software |distributed |released |licen[cs]ed |available |provided )+(you can redistribute it and or modify it )?under (the )?(terms of )?(the )?{}", 0.95),
    (1, "{}", 0.8),
    (2, "(licen[cs]ed? |under )(the )?{}( licen[cs]ed?)?", 0.7),
)
#: Wording of licence texts themselves, with a keyword: label, keyword, pattern.
WORDING = (
    ("mit", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("public-domain", "public domain", "(released |dedicated |placed )?(in|into|to) the public domain"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("proprietary", "all rights reserved", "all rights reserved"),
)
#: No rule matches a text without one of these.
EVIDENCE = re.compile(
    rb"licen[cs]e|spdx|copyright|permi(ssion|tted)|public domain|rights reserved|creativecommons|creative commons"
    rb"|under |cc0|mozilla org|eclipse org|python org|postgresql org|wtfpl|zlib|scripts sil|mariadb com|europa eu|mit no attribution"
)
#: Bytes to bytes: A-Z in lower case, other ASCII characters than letters and digits to spaces.
WORDS_ONLY = bytes(
    c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: re.Pattern
    pattern: re.Pattern
    sure: float


def build_rules() -> list[Rule]:
    """All rules by rank: stronger forms first, and licences in the order of the table."""
    compiled = lambda pattern: re.compile(rf"(?<= )(?:{pattern})(?= )".encode())
    rules = [Rule(label, re.compile(key.encode()), compiled(pattern), 1.0) for label, key, pattern in WORDING]
    for part, form, sure in FORMS:
        for label, entry in LICENCES.items():
            rules.append(Rule(label, re.compile(entry[0].encode()), compiled(form.format(f"(?:{entry[part]})")), sure))
    rules += [Rule(label, re.compile(p.encode()), compiled(p), 0.6) for p, label in PHRASES.items()]
    return rules


RULES = build_rules()


class Covered:
    """Intervals of which none lies inside another, by start and so by end too."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def holds(self, start: int, end: int) -> bool:
        """Whether one interval encloses the given one: of those that start early enough, the last ends last."""
        at = bisect_right(self.starts, start)
        return at > 0 and self.ends[at - 1] >= end

    def merge(self, found: list[tuple[int, int]]) -> None:
        """Take in intervals and leave out those inside others."""
        every = sorted([*zip(self.starts, self.ends, strict=True), *found], key=lambda i: (i[0], -i[1]))
        self.starts, self.ends = [], []
        for start, end in every:
            if not self.ends or end > self.ends[-1]:
                self.starts.append(start)
                self.ends.append(end)


def detections(words: bytes) -> list[tuple[int, int, Rule]]:
    """Detections ``(start, end, rule)`` in words joined and enclosed by single spaces."""
    kept: list[tuple[int, int, Rule]] = []
    covered = Covered()
    if EVIDENCE.search(words):
        for rule in RULES:
            if rule.keyword.search(words):
                found = [m.span() for m in rule.pattern.finditer(words)]
                if found := [i for i in found if not covered.holds(*i)]:
                    kept += [(start, end, rule) for start, end in found]
                    covered.merge(found)
    return kept


def scan_text(text: str | None) -> tuple:
    """Word count, phrase places, first and last place, phrase labels, all labels, score."""
    listed = (text or "").encode("utf-8", "replace").translate(WORDS_ONLY).split()
    words = b" " + b" ".join(listed) + b" "
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        wanted, at = f" {phrase} ".encode(), -1
        while (at := words.find(wanted, at + 1)) >= 0:
            places.append(at)
            labels.add(label)
    found = detections(words)
    every = labels | {rule.label for _, _, rule in found}
    word_at = lambda at: words.count(b" ", 0, at)
    return (
        len(listed), len(places), word_at(min(places)) if places else None, word_at(max(places)) if places else None,
        ",".join(sorted(labels)), ",".join(sorted(every)), max((rule.sure for _, _, rule in found), default=0.0),
    )


def scan(text: Column) -> Column:
    """A struct for each text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often the plain
    phrases occur and the smallest and largest word number at which one starts
    (null if none does); ``base_labels``: their labels; ``labels``: those and the
    rules' labels, sorted and joined by commas; ``score``: how sure the surest
    detection is, 0 to 1.  Null texts count as empty.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = pd.DataFrame([scan_text(t) for t in texts], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return of_batch(text)
