"""License notices by ordered signature rules.

A rule is a regular expression over the normalised words of a text, joined by one
space, with the keywords that every match of it holds.  Only rules whose keywords
all occur in a text are tried on it.  Of overlapping finds, one that lies inside a
find of a rule with higher priority, or inside a longer one of the same priority,
is suppressed, so that "gnu lesser general public license" isn't also a mention of
the general one.  Finds of basic phrases always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from presswork.llm.words import NOT_ALNUM, Words, chunks, spread_docs


@dataclass(frozen=True)
class Rule:
    """``priority`` 0 is the highest; ``trust`` is how sure a find is, from 0 to 1."""

    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    priority: int
    trust: float
    basic: bool = False


# Label, keywords and words of the basic phrases.
PHRASES = [
    ("mit", "mit license", "under the mit license"),
    ("apache-2", "apache license", "apache license version 2"),
    ("cc-by-nc", "cc nc", "cc by nc"),
]

# Label, keywords, and the names a license goes by.
NAMES = [
    ("mit", "mit", r"mit licen[sc]e|mit x11 licen[sc]e|expat licen[sc]e mit"),
    ("mit-0", "mit", r"mit no attribution(?: license)?|mit 0"),
    ("x11", "x11", r"x11 license"),
    ("apache-1", "apache", r"apache (?:software )?license (?:version )?1(?: [01])?"),
    ("apache-2", "apache", r"apache (?:software )?license (?:version |v)?2(?: 0)?|apache 2(?: 0)?(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd(?: license)?|bsd 2 clause(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:modified|new|revised|3 clause|three clause) bsd(?: license)?|bsd 3 clause(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd(?: license)?|bsd 4 clause(?: license)?"),
    ("0bsd", "bsd", r"(?:zero clause|0 clause) bsd(?: license)?"),
    ("isc", "isc", r"isc license"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e"),
    ("gpl", "gpl", r"gnu gpl|gpl license"),
    ("gpl-1", "general public", r"(?:gnu )?general public license (?:version |v)?1(?: 0)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public license (?:version |v)?2(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl (?:version |v)?2(?: 0)?(?: only| or later)?"),
    ("gpl-2", "gplv2", r"(?:gnu )?gplv2"),
    ("gpl-3", "general public", r"(?:gnu )?general public license (?:version |v)?3(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl (?:version |v)?3(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gplv3", r"(?:gnu )?gplv3"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: license)?"),
    ("lgpl-2.1", "general public", r"(?:gnu )?(?:lesser|library) general public license (?:version |v)?2(?: [01])?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl (?:version |v)?2(?: [01])?"),
    ("lgpl-3", "general public", r"(?:gnu )?lesser general public license (?:version |v)?3(?: 0)?"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl (?:version |v)?3(?: 0)?"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public license(?: (?:version |v)?3(?: 0)?)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?: (?:version |v)?3(?: 0)?)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license(?: (?:version )?1 [123])?"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:version )?1 [01]"),
    ("mpl-2", "mozilla", r"mozilla public license(?: (?:version |v)?2(?: 0)?)?"),
    ("mpl-2", "mpl", r"mpl (?:version )?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public license (?:version |v)?1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public license(?: (?:version |v)?2(?: 0)?)?"),
    ("edl", "eclipse", r"eclipse distribution license(?: (?:version |v)?1(?: 0)?)?"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("cddl", "common development", r"common development and distribution license"),
    ("cpl", "common public", r"common public license(?: (?:version )?1 0)?"),
    ("eupl", "union public", r"european union public licen[sc]e(?: (?:version |v)?1 [012])?"),
    ("eupl", "eupl", r"eupl(?: (?:version |v)?1 [012])?"),
    ("osl-3", "open software", r"open software license(?: (?:version |v)?3(?: 0)?)?"),
    ("afl-3", "academic free", r"academic free license(?: (?:version |v)?[23](?: [01])?)?"),
    ("artistic", "artistic", r"artistic license"),
    ("artistic-2", "artistic", r"artistic license (?:version )?2(?: 0)?"),
    ("bsl", "boost", r"boost software license(?: (?:version )?1(?: 0)?)?"),
    ("busl", "business source", r"business source license(?: (?:version )?1 1)?"),
    ("sspl", "side public", r"server side public license(?: (?:version |v)?1)?"),
    ("elastic-2", "elastic", r"elastic license(?: (?:version |v)?2(?: 0)?)?"),
    ("polyform", "polyform", r"polyform (?:noncommercial|small business|shield|strict|perimeter)(?: license)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("libpng", "libpng", r"libpng license"),
    ("openssl", "openssl", r"openssl license"),
    ("php", "php", r"php license(?: (?:version )?3 0[01]?)?"),
    ("psf-2", "python software", r"python software foundation license(?: version 2)?"),
    ("ruby", "ruby", r"ruby license"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("unicode", "unicode", r"unicode (?:license|terms of use)"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? license"),
    ("w3c", "w3c", r"w3c (?:software (?:notice and )?|document )license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("unlicense", "unlicense", r"unlicense"),
    ("ofl", "open font", r"(?:sil )?open font license(?: (?:version )?1 [01])?"),
    ("mulan-2", "mulan", r"mulan (?:psl|permissive software license)(?: v?2)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("odbl", "open database", r"open database license(?: (?:version |v)?1 0)?"),
    ("odbl", "odbl", r"odbl(?: 1 0)?"),
    ("odc-by", "commons attribution", r"open data commons attribution license"),
    ("pddl", "public domain dedication", r"open data commons public domain dedication and license"),
    ("ogl", "open government", r"open government licen[sc]e(?: (?:version |v)?[123](?: 0)?)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative zero", r"creative commons zero"),
    ("cc-by", "cc", r"cc by(?: [1234] [05])?"),
    ("cc-by-sa", "cc sa", r"cc by sa(?: [1234] [05])?"),
    ("cc-by-nd", "cc nd", r"cc by nd(?: [1234] [05])?"),
    ("cc-by-nc", "cc nc", r"cc by nc(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc nc sa", r"cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc-nd", "cc nc nd", r"cc by nc nd(?: [1234] [05])?"),
    ("cc-by", "creative commons attribution", r"creative commons attribution(?: [1234] [05])?(?: international)?"),
    ("cc-by-sa", "creative commons attribution", r"creative commons attribution share ?alike(?: [1234] [05])?"),
    ("cc-by-nd", "creative commons attribution", r"creative commons attribution no ?deriv(?:s|atives)(?: [1234] [05])?"),
    ("cc-by-nc", "creative commons attribution", r"creative commons attribution non ?commercial(?: [1234] [05])?"),
    ("cc-by-nc-sa", "creative commons attribution", r"creative commons attribution non ?commercial share ?alike(?: [1234] [05])?"),
    ("cc-by-nc-nd", "creative commons attribution", r"creative commons attribution non ?commercial no ?deriv(?:s|atives)(?: [1234] [05])?"),
]

# SPDX identifiers of each label; suffixes such as "-only" may follow.
SPDX = {
    "mit": "MIT", "mit-0": "MIT-0", "x11": "X11", "apache-1": "Apache-1.0 Apache-1.1", "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause", "bsd-3-clause": "BSD-3-Clause", "bsd-4-clause": "BSD-4-Clause", "0bsd": "0BSD",
    "isc": "ISC", "gpl-1": "GPL-1.0", "gpl-2": "GPL-2.0", "gpl-3": "GPL-3.0", "lgpl-2.1": "LGPL-2.0 LGPL-2.1",
    "lgpl-3": "LGPL-3.0", "agpl-3": "AGPL-3.0", "gfdl": "GFDL-1.1 GFDL-1.2 GFDL-1.3", "mpl-1.1": "MPL-1.0 MPL-1.1",
    "mpl-2": "MPL-2.0", "epl-1": "EPL-1.0", "epl-2": "EPL-2.0", "cddl": "CDDL-1.0 CDDL-1.1", "cpl": "CPL-1.0",
    "eupl": "EUPL-1.0 EUPL-1.1 EUPL-1.2", "osl-3": "OSL-3.0", "afl-3": "AFL-2.0 AFL-2.1 AFL-3.0",
    "artistic": "Artistic-1.0", "artistic-2": "Artistic-2.0", "bsl": "BSL-1.0", "busl": "BUSL-1.1", "sspl": "SSPL-1.0",
    "elastic-2": "Elastic-2.0", "polyform": "PolyForm-Noncommercial-1.0.0 PolyForm-Small-Business-1.0.0",
    "zlib": "Zlib", "libpng": "Libpng libpng-2.0", "openssl": "OpenSSL", "php": "PHP-3.0 PHP-3.01", "psf-2": "PSF-2.0 Python-2.0",
    "ruby": "Ruby", "postgresql": "PostgreSQL", "unicode": "Unicode-3.0 Unicode-DFS-2015 Unicode-DFS-2016 Unicode-TOU",
    "ncsa": "NCSA", "w3c": "W3C W3C-19980720 W3C-20150513", "wtfpl": "WTFPL", "unlicense": "Unlicense", "ofl": "OFL-1.0 OFL-1.1",
    "mulan-2": "MulanPSL-2.0", "ms-pl": "MS-PL", "ms-rl": "MS-RL", "odbl": "ODbL-1.0", "odc-by": "ODC-By-1.0", "pddl": "PDDL-1.0",
    "ogl": "OGL-UK-1.0 OGL-UK-2.0 OGL-UK-3.0", "cc0": "CC0-1.0",
} | {f"cc-{kind}": " ".join(f"CC-{kind.upper()}-{v}" for v in ("1.0", "2.0", "2.5", "3.0", "4.0")) for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")}

# Sentences that give a license away without its name.
SENTENCES = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "hereby granted", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2", "except compliance", r"you may not use this file except in compliance with the license"),
    ("bsd", "redistribution binary", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse promote", r"may be used to endorse or promote products derived from this software"),
    ("gpl", "redistribute free", r"free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2", "mozilla", r"subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated|is|are) (?:in|into|to) the public domain"),
    ("all-rights-reserved", "rights reserved", r"all rights reserved"),
    ("all-rights-reserved", "derechos reservados", r"todos los derechos reservados"),
    ("all-rights-reserved", "rechte vorbehalten", r"alle rechte vorbehalten"),
]

GRANT = r"(?:licen[sc]ed|released|distributed|available|published|provided|covered|shared|used) (?:to you )?(?:under|by) (?:an? |the )?(?:terms of )?(?:an? |the )?"
# Spelling of a rule, its priority and trust; the name replaces the braces.
FORMS = [
    (GRANT + r"(?:{})", 1, 0.95),
    (r"(?:{})", 2, 0.6),
]


@lru_cache(maxsize=1)
def signature_rules() -> list[Rule]:
    """All rules, highest priority first."""

    def rule(label: str, keywords: tuple[str, ...], pattern: str, priority: int, trust: float, basic: bool = False) -> Rule:
        return Rule(label, keywords, re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()), priority, trust, basic)

    rules = [rule(label, tuple(words.split()), phrase, 0, 0.9, True) for label, words, phrase in PHRASES]
    rules += [rule(label, tuple(words.split()), text, 1, 0.9) for label, words, text in SENTENCES]
    for label, identifiers in SPDX.items():
        names = "|".join(re.sub(r"[^a-z0-9]+", " ", x) for x in identifiers.lower().split())
        rules.append(rule(label, ("spdx",), f"spdx license identifier (?:{names})", 0, 1.0))
    for form, priority, trust in FORMS:
        rules += [rule(label, tuple(words.split()), form.format(name), priority, trust) for label, words, name in NAMES]
    return sorted(rules, key=lambda r: r.priority)


@dataclass(frozen=True)
class Find:
    """Words ``start`` up to ``end`` of a text match ``rule``."""

    start: int
    end: int
    rule: Rule


def resolve(finds: list[Find]) -> list[Find]:
    """Finds that no stronger one contains, in text order.

    Stronger finds come first; of those so far, only the furthest end of the ones
    that start no later matters, which a sweep in order of start keeps track of.
    """
    kept = []
    for level in sorted({f.rule.priority for f in finds}):
        own = [f for f in finds if f.rule.priority == level]
        sweep = sorted([(f.start, -f.end, 0, i, f) for i, f in enumerate(kept)] + [(f.start, -f.end, 1, i, f) for i, f in enumerate(own)], key=lambda x: x[:4])
        reach, held = -1, []
        for _, _, new, _, f in sweep:
            if new and (f.end > reach or f.rule.basic):
                held.append(f)
            reach = max(reach, f.end)
        kept += held
    return sorted(kept, key=lambda f: (f.start, f.end))


def find_licenses(words: list[bytes], present: set[str]) -> list[Find]:
    """Resolved finds in normalised ``words`` that hold the keywords ``present``."""
    text = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
    finds = []
    for rule in signature_rules():
        if all(k in present for k in rule.keywords):
            spans = [m.span() for m in rule.pattern.finditer(text)]
            if spans:
                at = np.searchsorted(spaces, np.array(spans))
                finds += [Find(a, b + 1, rule) for a, b in at.tolist()]
    return resolve(finds)


FIELDS = [
    ("n_words", pa.int64(), "long"),
    ("n_base", pa.int64(), "long"),
    ("first_word", pa.int64(), "long"),
    ("last_word", pa.int64(), "long"),
    ("base_labels", pa.list_(pa.string()), "array<string>"),
    ("labels", pa.list_(pa.string()), "array<string>"),
    ("score", pa.float64(), "double"),
]


def scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = sorted({k for rule in signature_rules() for k in rule.keywords})
    raw = "".join(names).encode()
    ends = np.cumsum([0, *(len(k.encode()) for k in names)])
    known = Words(np.frombuffer(raw, np.uint8), ends, NOT_ALNUM, fold=True).hash
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            words = Words(data, offsets, NOT_ALNUM, fold=True)
            hits = np.flatnonzero(np.isin(words.hash, known))
            present: dict[int, set[str]] = {}
            order = np.argsort(known)
            which = order[np.searchsorted(known[order], words.hash[hits])]
            for doc, k in np.unique(np.column_stack([spread_docs(words.first)[hits], which]), axis=0).tolist():
                present.setdefault(doc, set()).add(names[k])
            rows = [[n, 0, None, None, [], [], 0.0] for n in np.diff(words.first).tolist()]
            for doc, keywords in present.items():
                if not any(all(k in keywords for k in rule.keywords) for rule in signature_rules()):
                    continue
                low, high = int(words.first[doc]), int(words.first[doc + 1])
                folded = data[offsets[doc] : offsets[doc + 1]].tobytes().lower()
                starts, stops = words.start[low:high] - offsets[doc], words.end[low:high] - offsets[doc]
                finds = find_licenses([folded[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], keywords)
                basic = [f.start for f in finds if f.rule.basic]
                rows[doc][1:] = [
                    len(basic),
                    min(basic, default=None),
                    max(basic, default=None),
                    sorted({f.rule.label for f in finds if f.rule.basic}),
                    sorted({f.rule.label for f in finds}),
                    max((f.rule.trust for f in finds), default=0.0),
                ]
            columns = zip(*rows, strict=True) if rows else [[] for _ in FIELDS]
            arrays = [pa.array(list(c), kind) for c, (_, kind, _) in zip(columns, FIELDS, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], ["doc_id", *(name for name, _, _ in FIELDS)])


def label_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every row of ``docs`` (doc_id, text).

    ``n_base`` counts places of the basic phrases, ``first_word`` and ``last_word``
    are the least and greatest word that one starts at, from 0, or NULL;
    ``base_labels`` and ``labels`` are sorted lists, the latter of all rules;
    ``score`` is the trust in the surest find.  A NULL or empty text has no words
    and no labels.  Repeated rows, and rows without id, each get their row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan_texts, f"doc_id {kind}, " + ", ".join(f"{name} {sql}" for name, _, sql in FIELDS))
