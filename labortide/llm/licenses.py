"""License notices in texts, found by ordered signature rules.

Each rule has a keyword that must occur before its regular expression runs, and
rules come in order of priority. Where one detection lies inside another, only
the outer one counts; of two equal ranges the rule listed first wins.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Consecutive words that count as a license notice on their own.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

VERSION = r"(?:,?\s+(?:version|v\.?)?\s*{})"
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution[- ]share\\s?alike",
    "by-nd": "attribution[- ]no\\s?deriv(?:ative)?s(?:\\s+works)?",
    "by-nc": "attribution[- ]non\\s?commercial",
    "by-nc-sa": "attribution[- ]non\\s?commercial[- ]share\\s?alike",
    "by-nc-nd": "attribution[- ]non\\s?commercial[- ]no\\s?deriv(?:ative)?s",
}
GNU = {
    "agpl": "affero\\s+general\\s+public\\s+licen[sc]e",
    "lgpl": "(?:lesser|library)\\s+general\\s+public\\s+licen[sc]e",
    "gpl": "general\\s+public\\s+licen[sc]e",
    "gfdl": "free\\s+documentation\\s+licen[sc]e",
}
GNU_VERSIONS = {"agpl": "3", "lgpl": "2 2.1 3", "gpl": "1 2 3", "gfdl": "1.1 1.2 1.3"}
# label, keyword, pattern; matched against lower-cased text, most specific first.
NOTICES = """
apache-2.0 | apache | apache\\s+(?:software\\s+)?licen[sc]e,?\\s+(?:version|v\\.?)?\\s*2(?:\\.0)?\\b
apache-1.1 | apache | apache\\s+(?:software\\s+)?licen[sc]e,?\\s+(?:version|v\\.?)?\\s*1\\.1\\b
apache-1.0 | apache | apache\\s+(?:software\\s+)?licen[sc]e,?\\s+(?:version|v\\.?)?\\s*1\\.0\\b
apache | apache | apache\\s+(?:software\\s+)?licen[sc]e
apache | apache | licensed\\s+under\\s+(?:the\\s+)?apache\\b
mit-0 | attribution | mit\\s+no\\s+attribution(?:\\s+licen[sc]e)?
mit | mit | (?:licensed\\s+under\\s+)?(?:the\\s+)?\\bmit(?:/x11)?\\s+licen[sc]e
mit | permission | permission\\s+is\\s+hereby\\s+granted,\\s+free\\s+of\\s+charge,\\s+to\\s+any\\s+person\\s+obtaining
isc | isc | \\bisc\\s+licen[sc]e
isc | permission | permission\\s+to\\s+use,\\s+copy,\\s+modify,\\s+and(?:/or)?\\s+distribute\\s+this\\s+software
bsd-4-clause | bsd | (?:bsd[- ]4[- ]clause|4[- ]clause\\s+bsd|original\\s+bsd)(?:\\s+licen[sc]e)?
bsd-3-clause | bsd | (?:bsd[- ]3[- ]clause|3[- ]clause\\s+bsd|(?:new|revised|modified)\\s+bsd)(?:\\s+licen[sc]e)?
bsd-2-clause | bsd | (?:bsd[- ]2[- ]clause|2[- ]clause\\s+bsd|simplified\\s+bsd)(?:\\s+licen[sc]e)?
bsd-zero-clause | bsd | (?:zero[- ]clause\\s+bsd|0bsd)(?:\\s+licen[sc]e)?
bsd | bsd | \\bbsd(?:[- ]style)?\\s+licen[sc]e
bsd | redistribution | redistribution\\s+and\\s+use\\s+in\\s+source\\s+and\\s+binary\\s+forms
mpl-2.0 | mozilla | mozilla\\s+public\\s+licen[sc]e,?\\s+(?:version|v\\.?)?\\s*2(?:\\.0)?\\b
mpl-1.1 | mozilla | mozilla\\s+public\\s+licen[sc]e,?\\s+(?:version|v\\.?)?\\s*1\\.1\\b
mpl | mozilla | mozilla\\s+public\\s+licen[sc]e
epl-2.0 | eclipse | eclipse\\s+public\\s+licen[sc]e,?\\s+(?:-|version|v\\.?)?\\s*2(?:\\.0)?\\b
epl-1.0 | eclipse | eclipse\\s+public\\s+licen[sc]e,?\\s+(?:-|version|v\\.?)?\\s*1(?:\\.0)?\\b
epl | eclipse | eclipse\\s+public\\s+licen[sc]e
cddl | common | common\\s+development\\s+and\\s+distribution\\s+licen[sc]e
cpl-1.0 | common | common\\s+public\\s+licen[sc]e
eupl | european | european\\s+union\\s+public\\s+licen[sc]e
artistic-2.0 | artistic | artistic\\s+licen[sc]e,?\\s+(?:version|v\\.?)?\\s*2(?:\\.0)?\\b
artistic | artistic | \\bartistic\\s+licen[sc]e
boost-1.0 | boost | boost\\s+software\\s+licen[sc]e
zlib | zlib | \\bzlib(?:/libpng)?\\s+licen[sc]e
unlicense | unlicense | \\bthe\\s+unlicense\\b
unlicense | public domain | free\\s+and\\s+unencumbered\\s+software\\s+released\\s+into\\s+the\\s+public\\s+domain
wtfpl | public | do\\s+what\\s+the\\s+f\\w+\\s+you\\s+want\\s+to\\s+public\\s+licen[sc]e
public-domain | public domain | (?:released|dedicated|placed)\\s+(?:in)?to\\s+the\\s+public\\s+domain
python-2.0 | python | python\\s+software\\s+foundation\\s+licen[sc]e
php-3.01 | php | \\bphp\\s+licen[sc]e
openssl | openssl | \\bopenssl\\s+licen[sc]e
ofl-1.1 | font | (?:sil\\s+)?open\\s+font\\s+licen[sc]e
odbl-1.0 | database | open\\s+(?:data\\s+commons\\s+open\\s+)?database\\s+licen[sc]e
ms-pl | microsoft | microsoft\\s+public\\s+licen[sc]e
ms-rl | microsoft | microsoft\\s+reciprocal\\s+licen[sc]e
bsl-1.1 | business | business\\s+source\\s+licen[sc]e
sspl-1.0 | server | server\\s+side\\s+public\\s+licen[sc]e
elastic-2.0 | elastic | elastic\\s+licen[sc]e
cecill | cecill | \\bcecill(?:-[bc])?(?:\\s+(?:free\\s+software\\s+)?licen[sc]e)?
vim | vim | \\bvim\\s+licen[sc]e
postgresql | postgresql | \\bpostgresql\\s+licen[sc]e
proprietary | all rights | \\ball\\s+rights\\s+reserved\\b
""".replace("\\\\", "\\")

# SPDX identifiers of each label in lower case, where they aren't the label itself.
IDENTIFIERS = r"""
bsd-4-clause | bsd-4-clause-(?:uc|shortened)
bsd-3-clause | bsd-3-clause-[a-z0-9-]+
bsd-2-clause | bsd-2-clause-[a-z0-9-]+
bsd-zero-clause | 0bsd
bsd | bsd-1-clause
mpl-2.0 | mpl-2\.0-no-copyleft-exception
mpl | mpl-1\.0
cddl | cddl-1\.[01]
eupl | eupl-1\.[012]
artistic | artistic-1\.0(?:-perl|-cl8)?
boost-1.0 | bsl-1\.0
zlib | zlib-acknowledgement
public-domain | cc-pddc|pddl-1\.0
python-2.0 | python-2\.0\.1|psf-2\.0
ofl-1.1 | ofl-1\.1-(?:no-)?rfn
bsl-1.1 | busl-1\.1
cecill | cecill-(?:[12]\.[01]|b|c)
agpl | agpl-1\.0(?:-only|-or-later)?
"""
# What stands before an identifier: the tag and, in an expression, other identifiers.
OTHERS = r"(?:[\w.+:-]{1,60}\){0,9}\s{1,3}(?:and|or|with)\s{1,3}\({0,9})?" * 9
TAG = r"spdx-license-identifier:\s{0,9}\({0,9}" + OTHERS


def identifier_rules(labels: list[str]) -> list[tuple[str, str, str]]:
    """A rule per label for its identifiers after an SPDX tag."""
    forms = {x: [x.replace(".", "\\.")] for x in labels}
    for line in IDENTIFIERS.strip().splitlines():
        label, form = line.split(" | ")
        forms[label].append(form)
    for name, versions in GNU_VERSIONS.items():
        for version in versions.split():
            number = (version if "." in version else f"{version}.0").replace(".", "\\.")
            form = f"{name}-{number}(?:-(?:no-)?invariants)?"
            forms[f"{name}-{version}"].append(f"{form}(?:-only|-with-[a-z0-9.-]+)?")
            forms[f"{name}-{version}-or-later"].append(f"{form}(?:-or-later|\\+)")
    for label in labels:
        if re.fullmatch(r"cc-by.*\d", label):
            forms[label].append(label.replace(".", "\\.") + "-[a-z]{2,3}")  # ported to a country's law
    end = "(?![\\w+-]|\\.\\w)"
    # The tag is only looked for where an identifier stands.
    return [(x, "spdx", f"(?=(?:{'|'.join(f)})\\+?{end})(?<={TAG})(?:{'|'.join(f)})\\+?{end}") for x, f in forms.items()]


def signature_rules() -> list[tuple[str, str, str]]:
    """All rules as (label, keyword, pattern), in order of priority.

    Licenses that come in versions, ports or short identifiers get one rule per
    form; the rest are written out one by one.
    """
    rules = []
    for label, versions in GNU_VERSIONS.items():
        for version in reversed(versions.split()):
            number = version.replace(".", "\\.") + ("(?:\\.0)?" if "." not in version else "") + "(?!\\.?\\d)"
            name = f"(?:gnu\\s+)?{GNU[label]}"
            rules.append((f"{label}-{version}-or-later", "later", f"{name}{VERSION.format(number)},?\\s+or\\s+(?:\\(at\\s+your\\s+option\\)\\s+)?(?:any\\s+)?later"))
            rules.append((f"{label}-{version}", "public" if label != "gfdl" else "documentation", f"{name}{VERSION.format(number)}"))
            rules.append((f"{label}-{version}", label, f"\\b(?:gnu\\s+)?{label}[- ]?v?{number}"))
        rules.append((label, "public" if label != "gfdl" else "documentation", f"(?:gnu\\s+)?{GNU[label]}"))
    for code, words in reversed(CREATIVE_COMMONS.items()):
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            number = version.replace(".", "\\.")
            rules.append((f"cc-{code}-{version}", "creative", f"creative\\s+commons\\s+{words}\\s+(?:licen[sc]e\\s+)?{number}"))
            rules.append((f"cc-{code}-{version}", "creative", f"creative\\s+commons\\s+{words}\\s+{number}\\s+(?:international|unported|generic)(?:\\s+licen[sc]e)?"))
            rules.append((f"cc-{code}-{version}", "cc", f"\\bcc[- ]{code}[- ]{number}"))
            rules.append((f"cc-{code}-{version}", "creativecommons", f"creativecommons\\.org/licenses/{code}/{number}"))
        rules.append((f"cc-{code}", "creative", f"creative\\s+commons\\s+{words}(?:\\s+licen[sc]e)?"))
    rules.append(("cc0-1.0", "cc0", "\\bcc0(?:[- ]1\\.0)?(?:\\s+universal)?"))
    rules.append(("creative-commons", "creative", "creative\\s+commons(?:\\s+licen[sc]e)?"))
    rules += [tuple(x.strip() for x in line.split(" | ")) for line in NOTICES.strip().splitlines()]
    return rules + identifier_rules(list(dict.fromkeys(label for label, _, _ in rules)))


def gates(rules: list[tuple[str, str, str]]) -> list[str]:
    """A few short strings, one of which every text that matches some rule holds."""
    always = re.compile(r"licen(?:\[sc\]|s)e(?!\)\?)")
    return list(dict.fromkeys("licen" if always.search(pattern) else keyword for _, keyword, pattern in rules))


def lower_ascii(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def spaced_words(text: Column) -> Column:
    """The words of a text, each with a space on either side.

    Words are runs of ASCII letters and digits and non-ASCII characters.
    """
    inner = F.trim(F.regexp_replace(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "  "))
    return F.when(inner != "", F.concat(F.lit(" "), inner, F.lit(" "))).otherwise("")


def word_count(spaced: Column) -> Column:
    return F.floor((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2)


def phrase_starts(spaced: Column, phrase: str) -> Column:
    """Word positions where the phrase's words stand one after another."""
    gaps = F.split(spaced, f" {phrase.replace(' ', '  ')} ", -1)
    size = len(phrase.split())
    ends = F.aggregate(
        F.slice(gaps, 1, F.size(gaps) - 1),
        F.array().cast("array<long>"),
        lambda done, gap: F.concat(
            done, F.array(F.coalesce(F.get(done, F.size(done) - 1) + size, F.lit(0)) + word_count(gap))
        ),
    )
    return F.when(F.size(gaps) > 1, ends).otherwise(F.array().cast("array<long>"))


def detections(lowered: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Every range some rule matches: (start, -end, rule's place, label).

    Sorted, an outer range comes before the ranges inside it, and of two equal
    ranges the one of the earlier rule comes first.
    """
    table = F.array(*[F.struct(F.lit(i).alias("place"), *[F.lit(v).alias(k) for k, v in zip(("label", "keyword", "pattern"), r, strict=True)]) for i, r in enumerate(rules)])

    def ranges(rule: Column) -> Column:
        found = F.regexp_extract_all(lowered, rule["pattern"], F.lit(0))
        gaps = F.split(lowered, rule["pattern"], -1)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,back:int,place:int,label:string>>").alias("all"))
        return F.aggregate(
            F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match")),
            start,
            lambda s, x: F.struct(
                (s["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
                F.concat(
                    s["all"],
                    F.array(
                        F.struct(
                            (s["at"] + F.length(x["gap"])).alias("start"),
                            (-(s["at"] + F.length(x["gap"]) + F.length(x["match"]))).alias("back"),
                            rule["place"].alias("place"),
                            rule["label"].alias("label"),
                        )
                    ),
                ).alias("all"),
            ),
            lambda s: s["all"],
        )

    present = F.filter(table, lambda rule: F.contains(lowered, rule["keyword"]))
    return F.sort_array(F.flatten(F.transform(present, ranges)))


def outer_labels(found: Column) -> Column:
    """Distinct labels of the detections that lie in no other one."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"))
    return F.aggregate(
        found,
        start,
        lambda s, x: F.when(-x["back"] <= s["end"], s).otherwise(
            F.struct((-x["back"]).alias("end"), F.array_union(s["labels"], F.array(x["label"])).alias("labels"))
        ),
        lambda s: s["labels"],
    )


def license_scan(docs: DataFrame) -> DataFrame:
    """License notices of every document, as one row per row of ``docs``.

    Columns: ``doc_id``; ``n_words``; ``starts``, the sorted word positions of
    the plain phrases of ``PHRASES``; ``base_labels``, the labels of those
    phrases; ``labels``, these and what the signature rules detect. A null or
    empty text has no words and no labels. Each row is judged on its own, so
    repeated rows, keys and further columns make no difference.
    """
    rules = signature_rules()
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.lower(text).alias("lower"), spaced_words(text).alias("spaced"))
    gated = reduce(Column.__or__, [F.contains("lower", F.lit(g)) for g in gates(rules)])
    rows = rows.select(
        "doc_id",
        word_count(F.col("spaced")).alias("n_words"),
        F.when(F.contains("lower", F.lit("license")), lower_ascii(F.col("spaced"))).alias("spaced"),
        F.when(gated, lower_ascii(F.col("text"))).alias("lowered"),
    )
    none = F.array().cast("array<long>")
    rows = rows.select(
        "doc_id",
        "n_words",
        *[F.coalesce(phrase_starts(F.col("spaced"), p), none).alias(label) for p, label in PHRASES.items()],
        F.when(F.col("lowered").isNotNull(), outer_labels(detections(F.col("lowered"), rules))).alias("ruled"),
    )
    base = F.array_compact(F.array(*[F.when(F.size(x) > 0, F.lit(x)) for x in PHRASES.values()]))
    return rows.select(
        "doc_id",
        "n_words",
        F.sort_array(F.concat(*PHRASES.values())).alias("starts"),
        F.sort_array(base).alias("base_labels"),
        F.sort_array(F.array_union(base, F.coalesce("ruled", F.array().cast("array<string>")))).alias("labels"),
    )
