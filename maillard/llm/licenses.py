"""Finding licence notices in texts with an ordered list of signature rules."""

from __future__ import annotations

import re
from functools import cache, reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillard.llm.native import let, running, text_or_empty

#: Anything that separates words here: ASCII other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Word phrases and the labels that they always give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: What a space in a keyword or pattern stands for: white space, also over lines that begin with comment marks.
BLANK = r"[\t\f\x0B \xA0]"
GAP = rf"(?:{BLANK}*+(?:[\r\n]{BLANK}*+(?:(?:[#*/;%!>|:\"'-]++|dnl\b|rem\b){BLANK}*+)?+)++|{BLANK}++)"
#: The number of a list item at the start of a line, which is no version of a name before it.
ITEM = r"\s*[\r\n][\s#*/;%!>|:\"'-]*\d+[.)]\s"

#: Licences with versions: label, keyword that the text must hold (a pattern), name, and versions.
VERSIONED = [
    ("agpl", "affero|agpl", r"(gnu )?affero general public licen[sc]e|\bagpl", "1.0 3.0"),
    ("lgpl", "lesser|library general|lgpl", r"(gnu )?(lesser|library) general public licen[sc]e|\blgpl", "2.0 2.1 3.0"),
    ("gpl", "general public|gpl", r"(gnu )?general public licen[sc]e|\b(gnu )?gpl", "1.0 2.0 3.0"),
    ("gfdl", "free documentation|gfdl", r"(gnu )?free documentation licen[sc]e|\bgfdl", "1.1 1.2 1.3"),
    ("apache", "apache", r"apache[ -](software )?licen[sc]e|\bapache", "1.0 1.1 2.0"),
    ("mpl", r"mozilla|\bmpl", r"mozilla public licen[sc]e|\bmpl", "1.0 1.1 2.0"),
    ("epl", r"eclipse|\bepl", r"eclipse public licen[sc]e|\bepl", "1.0 2.0"),
    ("eupl", "european union|eupl", r"european union public licen[sc]e|\beupl", "1.0 1.1 1.2"),
    ("cddl", "common development|cddl", r"common development and distribution licen[sc]e|\bcddl", "1.0 1.1"),
    ("cpl", "common public", r"common public licen[sc]e", "1.0"),
    ("osl", "open software", r"open software licen[sc]e", "1.0 2.0 2.1 3.0"),
    ("afl", "academic free", r"academic free licen[sc]e", "1.2 2.0 2.1 3.0"),
    ("artistic", "artistic", r"artistic licen[sc]e", "1.0 2.0"),
    ("bsl", "boost", r"boost software licen[sc]e", "1.0"),
    ("ofl", "open font", r"(sil )?open font licen[sc]e", "1.0 1.1"),
    ("odbl", "open database", r"open database licen[sc]e", "1.0"),
    ("lppl", "latex project", r"latex project public licen[sc]e", "1.0 1.1 1.2 1.3"),
    ("python", "python", r"python( software foundation)? licen[sc]e", "2.0"),
    ("zpl", "zope", r"zope public licen[sc]e", "1.1 2.0 2.1"),
    ("ecl", "educational community", r"educational community licen[sc]e", "1.0 2.0"),
]
#: The terms of Creative Commons licences, as a pattern between their short forms, and their versions.
COMMONS = ["by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by"]
COMMONS_WORDS = {"by": "attribution", "nc": "non-?commercial", "nd": "no-?deriv(ative)?s?(works)?", "sa": "share-?alike"}
COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
#: Licences without versions: label, keyword and pattern.
PLAIN = [
    ("mit", r"\bmit\b", r"\bmit(/x11)? licen[sc]e|licen[sc]ed? under (the )?mit\b"),
    ("mit", "permission is hereby", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc", r"\bisc|permission to use", r"\bisc licen[sc]e|permission to use, copy, modify, and(/or)? distribute this software"),
    ("bsd-2-clause", "bsd", r"\b(2-clause|simplified|freebsd) bsd( licen[sc]e)?|\bbsd[ -]2-clause( licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"\b(3-clause|new|revised|modified) bsd( licen[sc]e)?|\bbsd[ -]3-clause( licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"\b(4-clause|original) bsd( licen[sc]e)?|\bbsd[ -]4-clause( licen[sc]e)?"),
    ("bsd", "bsd", r"\bbsd(-style)? licen[sc]e"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms, with or without modification"),
    ("zlib", "zlib", r"\bzlib(/libpng)? licen[sc]e"),
    ("unlicense", "unlicen", r"\bthe unlicen[sc]e|unlicen[sc]e\.org"),
    ("wtfpl", "want to public", r"do what the \w+ you want to public licen[sc]e"),
    ("cc0-1.0", "cc0|publicdomain/zero", r"\bcc0( 1\.0)?( universal)?|publicdomain/zero/1\.0"),
    ("public-domain", "public domain", r"(released|placed|dedicated|is) (in|into|to) the public domain"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "copyright", r"copyright (\(c\)|©)? ?[12]\d{3}"),
    ("other", "licen", r"(licen[sc]ed|released|distributed) under (the |a |an )?(?:[^.\n]|\n(?!\s*\n)){1,60}? licen[sc]e"),
]


def spaced(pattern: str) -> str:
    """Let every space of a pattern match any gap between words."""
    return pattern.replace("[ -]", "(?: |-)").replace(" ", GAP)


@cache
def rules() -> list[tuple[str, str, str]]:
    """All rules as (label, keyword, pattern), the more telling first: grants that name a version,
    then names with a version, identifiers and addresses, then names alone."""
    grant = r"((licen[sc]ed|released|distributed|available|published) under (the )?(terms of (the )?)?)"
    named, cited, loose = [], [], []

    def add(label: str, keyword: str, name: str, number: str, plain: bool) -> None:
        major = number.removesuffix(".0").replace(".", r"\.") + (r"(\.0)?" if number.endswith(".0") else "")
        end = r"(?![.]?\d)"
        later = rf",?( or \(?at your option\)? any later version| or later|\+){end}"
        versioned = rf"({name}),?(?!{ITEM})[ -]?(version |v\.? ?)?{major}"
        named.extend([(f"{label}-{number}-or-later", keyword, f"{grant}?{versioned}{later}")] if "gpl" in label else [])
        named.append((f"{label}-{number}", keyword, f"{grant}{versioned}{end}"))
        cited.append((f"{label}-{number}", keyword, versioned + end))
        if plain:
            cited.append((f"{label}-{number}", "spdx", rf"spdx-license-identifier: {label}-{major}(-only)?{end}"))

    for terms in COMMONS:
        spelt = "[ -]?".join(COMMONS_WORDS[t] for t in terms.split("-"))
        for number in COMMONS_VERSIONS.split():
            add(f"cc-{terms}", r"\bcc[ -]by|creative commons", rf"\bcc[ -]{terms.replace('-', '[ -]')}|creative commons {spelt}", number, True)
            cited.append((f"cc-{terms}-{number}", "creativecommons", rf"creativecommons\.org/licenses/{terms}/{number}".replace(".0", r"\.0")))
    for label, keyword, name, numbers in VERSIONED:
        for number in numbers.split():
            add(label, keyword, name, number, True)
        loose.append((label, keyword, f"{grant}?({name})(?![a-z0-9])"))
    plain = [(label, keyword, pattern if label == "other" else f"{grant}?({pattern})") for label, keyword, pattern in PLAIN]
    return [(label, keyword, spaced(pattern)) for label, keyword, pattern in named + cited + loose + plain]


@cache
def keywords() -> dict[str, list[str]]:
    """The keywords of all rules, each with the longest word of every alternative; a text without
    these words can't hold the keyword, and they are found much faster than a pattern."""
    longest = lambda x: max(re.findall("[a-z0-9]+", x.replace(r"\b", " ")), key=len)
    return {k: sorted({longest(x) for x in k.split("|")}) for _, k, _ in rules()}


def keywords_in(text: Column) -> Column:
    """The keywords that a lower-case text holds; only rules with one of them can match."""
    words = F.array(*[F.lit(w) for w in sorted({w for words in keywords().values() for w in words})])
    listed = F.array(*[F.struct(F.lit(k).alias("keyword"), F.lit(spaced(k)).alias("pattern"), F.array(*map(F.lit, words)).alias("words")) for k, words in keywords().items()])

    def held(present: Column) -> Column:
        likely = F.filter(listed, lambda k: F.arrays_overlap(k["words"], present) & F.rlike(text, k["pattern"]))
        return F.when(F.size(present) > 0, F.transform(likely, lambda k: k["keyword"])).otherwise(F.array().cast("array<string>"))

    return let(F.filter(words, lambda w: F.contains(text, w)), held)


def places(text: Column, pattern: Column) -> Column:
    """Start and end of every match of a pattern, as an array of structs."""

    def spans(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
        lengths = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(hit).alias("hit"), (F.length(gap) + F.length(hit)).alias("both")))
        return let(lengths, ends)

    def ends(lengths: Column) -> Column:
        reached = running(F.transform(lengths, lambda x: x["both"]), lambda x, y: x + y)
        return F.zip_with(reached, lengths, lambda end, x: F.struct((end - x["hit"]).alias("start"), end.alias("end")))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), spans)


def detections(text: Column, held: Column) -> Column:
    """What is left of all rules' matches in a lower-case text that holds the given keywords, by start.

    A match that lies within another one goes; of equal ones the earlier rule's stays.
    """
    listed = F.array(*[F.struct(F.lit(k).alias("priority"), *[F.lit(v).alias(n) for v, n in zip(r, ("label", "keyword", "pattern"), strict=True)]) for k, r in enumerate(rules())])
    tried = F.filter(listed, lambda r: F.array_contains(held, r["keyword"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(places(text, r["pattern"]), lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("back"), r["priority"].alias("priority"), r["label"].alias("label")))))

    def outermost(ordered: Column) -> Column:
        return let(running(F.transform(ordered, lambda x: -x["back"]), F.greatest), lambda reach: F.filter(ordered, lambda x, k: (k == 0) | (-x["back"] > F.get(reach, k - 1))))

    kept = let(F.sort_array(found), outermost)
    return F.transform(kept, lambda x: F.struct(x["start"].alias("start"), (-x["back"]).alias("end"), x["label"].alias("label"), x["priority"].alias("priority")))


DETECTIONS = "array<struct<start:int,end:int,label:string,priority:int>>"


def phrase_places(text: Column) -> Column:
    """Count, first and last word number, and labels of the phrases in a lower-case text; anything
    but words may stand between the words of a phrase."""
    phrase = "(?<= )(" + "|".join(PHRASES) + ")(?= )"
    words = F.concat(F.lit(" "), F.regexp_replace(text, BETWEEN + "+", " "), F.lit(" "))
    count = lambda x: F.size(F.filter(F.split(x, " +"), lambda w: w != "")).cast("long")

    def found(w: Column) -> Column:
        gaps, hits = F.split(w, phrase, -1), F.regexp_extract_all(w, F.lit(phrase), F.lit(0))
        labels = reduce(lambda x, kv: F.when(F.array_contains(hits, kv[0]), F.array_append(x, F.lit(kv[1]))).otherwise(x), PHRASES.items(), F.array().cast("array<string>"))
        last = count(w) - count(F.element_at(gaps, -1)) - count(F.element_at(hits, -1))
        return F.when(F.size(hits) > 0, F.struct(F.size(hits).cast("long").alias("n"), count(gaps[0]).alias("first"), last.alias("last"), labels.alias("labels")))

    return let(words, found)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence notices in every text.

    Adds n_words (words of ASCII letters and digits and all characters beyond ASCII), phrases
    (struct of n, first, last and labels for the plain phrases, null if there are none), notices
    (start, end, label and rule number of the detections, by start), labels (distinct and sorted, of both)
    and score (0 without a notice, up to 1 for a grant that names licence and version). Null and
    empty texts have none. Rows are neither merged nor dropped; existing columns of these names
    are replaced.
    """
    text = text_or_empty()
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    none = F.array().cast(DETECTIONS)
    notices = lambda held: F.when(F.size(held) > 0, let(lower, lambda x: detections(x, held))).otherwise(none)
    found = docs.withColumns({
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "phrases": F.when(F.contains(F.lower(text), F.lit("license")), phrase_places(lower)),
        "notices": let(let(F.lower(text), keywords_in), notices),
    })
    best = F.array_min(F.transform("notices", lambda x: x["priority"]))
    both = F.concat(F.coalesce("phrases.labels", F.array().cast("array<string>")), F.transform("notices", lambda x: x["label"]))
    score = F.when(best.isNotNull(), 1 - 0.5 * best / len(rules())).when(F.col("phrases").isNotNull(), 0.5).otherwise(0.0)
    return found.withColumns({"labels": F.array_sort(F.array_distinct(both)), "score": score})
