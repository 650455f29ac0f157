"""Licence labels of documents from a positional index of rare notice words.

The notices below are indexed by their rarest words, rarest by how many
documents of the corpus hold them.  A document's words are looked up in that
index; every posting votes for the place in the document where its notice
would begin, so words only count together when their relative positions
agree.  A notice counts as found where its mandatory phrase stands and most
of its words are in place.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patentlens.llm.common import map_values, utf8

# Lower-cases A-Z, keeps digits, letters and everything beyond ASCII, and
# turns all other characters into blanks.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))

# Phrases that name a licence, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licences that share the wording of their notices: label, the phrase that
# only this licence's notice has, name.
GNU_LICENCES = [
    ("gpl", "gnu general public license", "gnu general public license"),
    ("gpl", "the general public license", "general public license"),
    ("lgpl", "lesser general public license", "gnu lesser general public license"),
    ("lgpl", "library general public license", "gnu library general public license"),
    ("agpl", "affero general public license", "gnu affero general public license"),
]

# Creative Commons licences: the short code and the name of each.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by sa": "attribution sharealike",
    "by nd": "attribution noderivatives",
    "by nc": "attribution noncommercial",
    "by nc sa": "attribution noncommercial sharealike",
    "by nc nd": "attribution noncommercial noderivatives",
}
# Words that would make a name or code that of another licence.
NOT_LONGER = "(?! sa | nd | nc | sharealike | noderivatives | noderivs | noncommercial )"

# Notices: label, mandatory phrase (a pattern), opening words of the notice or of the licence's text.
NOTICES = [
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("apache", "apache license", "licensed under the apache license version 2 0 the license you may not use this file"
     " except in compliance with the license"),
    *[(label, phrase, f"this work is licensed under the {name} version 3") for label, phrase, name in GNU_LICENCES],
    *[(label, phrase, f"{'this program is free software ' if label == 'gpl' else ''}you can redistribute it and or modify"
       f" it under the terms of the {name} as published by the free software foundation") for label, phrase, name in GNU_LICENCES],
    ("gpl", "gnu general public license", "the gnu general public license is a free copyleft license for software and other"
     " kinds of works"),
    ("agpl", "affero general public license", "the gnu affero general public license is a free copyleft license for software"
     " and other kinds of works specifically designed to ensure cooperation with the community"),
    ("lgpl", "lesser general public license", "this version of the gnu lesser general public license incorporates the terms"
     " and conditions of version 3"),
    ("apache", "terms and conditions for use reproduction and distribution", "license shall mean the terms and conditions for"
     " use reproduction and distribution as defined by sections 1 through 9 of this document"),
    *[(f"cc {code}".replace(" ", "-"), f"cc {code}{NOT_LONGER}", f"licensed under cc {code} 4 0") for code in CREATIVE_COMMONS],
    *[(f"cc {code}".replace(" ", "-"), f"creative commons {pattern}{NOT_LONGER}", f"{opening} creative commons {name} 4 0 international {end}")
      for code, name in CREATIVE_COMMONS.items() for pattern in [name.replace("noderivatives", "noderiv(?:ative)?s")]
      for opening, end in [("this work is licensed under a", "license"),
                           ("you accept and agree to be bound by the terms and conditions of this", "public license")]],
    ("cc0", "cc0|public domain", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this"
     " software and associated documentation files"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification"
     " are permitted provided that the following conditions are met"),
    ("bsd", "copyright holders and contributors", "this software is provided by the copyright holders and contributors as is and"
     " any express or implied warranties including but not limited to the implied warranties of merchantability"),
    ("zlib", "altered source versions", "altered source versions must be plainly marked as such and must not be misrepresented"
     " as being the original software"),
    ("boost", "person or organization", "permission is hereby granted free of charge to any person or organization obtaining a"
     " copy of the software and accompanying documentation covered by this license"),
    ("epl", "eclipse public license", "the accompanying program is provided under the terms of this eclipse public license"),
    ("isc", "with or without fee", "permission to use copy modify and or distribute this software for any purpose with"
     " or without fee is hereby granted"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("public-domain", "public domain", "this is free and unencumbered software released into the public domain"),
]


def notice_word_counts(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many documents each word of the notices stands; one entry per
    notice word at most, whatever the size of the corpus."""
    vocabulary = frozenset(word.encode() for _, _, notice in NOTICES for word in notice.split())

    def start():
        def compute(texts):
            counts = Counter()
            for value in texts:
                counts.update(vocabulary.intersection(value.translate(WORD_BYTES).split()))
            return [0] * len(counts), [[word.decode() for word in counts], list(counts.values())]
        return compute

    fields = [T.StructField("word", T.StringType()), T.StructField("documents", T.LongType())]
    counts = map_values(docs, [], utf8(text), fields, start).groupBy("word").agg(F.sum("documents").alias("documents"))
    return {row.word: row.documents for row in counts.collect()}


class NoticeIndex:
    """Postings (notice, position) of the rarest words of each notice."""

    def __init__(self, documents: dict[str, int], rare_words: int, least_share: float):
        self.least_share = least_share
        self.notices = [(label, re.compile(f" (?:{phrase}) ".encode()), notice.encode().split()) for label, phrase, notice in NOTICES]
        self.postings = defaultdict(list)
        for number, (_, _, words) in enumerate(self.notices):
            rarest = sorted(set(words), key=lambda word: (documents.get(word.decode(), 0), word))[:rare_words]
            for position, word in enumerate(words):
                if word in rarest:
                    self.postings[word].append((number, position))
        self.words = frozenset(self.postings)

    def find(self, words: list[bytes]) -> dict[str, float]:
        """Best share of words in place per label, of the notices found."""
        if len(self.words.intersection(words)) < 2:
            return {}
        votes = Counter((number, place - position) for place, word in enumerate(words) if word in self.words
                        for number, position in self.postings[word])
        found = {}
        for (number, begin), count in votes.items():
            label, phrase, notice = self.notices[number]
            if count < 2:
                continue
            window = words[max(begin, 0):begin + len(notice) + 2]
            if not phrase.search(b" " + b" ".join(window) + b" "):
                continue
            in_place = sum(begin + i >= 0 and words[begin + i:begin + i + 1] == [word] for i, word in enumerate(notice))
            share = in_place / len(notice)
            if share >= self.least_share:
                found[label] = max(share, found.get(label, 0.0))
        return found


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase stands."""
    joined = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at, word, counted = joined.find(sought), 0, 0
        while at >= 0:
            word += joined.count(b" ", counted, at)
            counted = at
            places.append((word, label))
            at = joined.find(sought, at + 1)
    return places


FIELDS = [
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()),
]


def licence_labels(docs: DataFrame, id: str = "doc_id", text: str = "text", rare_words: int = 6,
                   least_share: float = 0.6) -> DataFrame:
    """One row per document: its licence phrases and all licence labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of the phrases in ``PHRASES``; ``labels`` adds the notices found
    through the index.  ``score`` is 1 with a phrase, otherwise the share of
    the best notice's words that are in place, otherwise 0.

    A null or empty text has no words, no labels and score 0; an empty table
    gives an empty result.  Repeated rows each get their own, equal row.
    """
    index = NoticeIndex(notice_word_counts(docs, text), rare_words, least_share)

    def start():
        def compute(texts):
            rows = []
            for value in texts:
                words = value.translate(WORD_BYTES).split()
                places = phrase_places(words) if b"license" in words or b"cc" in words else []
                found = index.find(words)
                base = {label for _, label in places}
                rows.append((len(words), len(places), min(places)[0] if places else None,
                             max(places)[0] if places else None, ",".join(sorted(base)),
                             ",".join(sorted(base | found.keys())),
                             1.0 if places else max(found.values(), default=0.0)))
            return None, list(zip(*rows)) if rows else [[] for _ in FIELDS]
        return compute

    return map_values(docs, [id], utf8(text), FIELDS, start)
