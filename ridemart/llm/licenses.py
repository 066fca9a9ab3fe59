"""Licence phrases and notices in texts, found by diagonal voting.

Every run of words in a text is looked up among the runs of the licence
templates. A match votes for a diagonal: its place in the text less its place in
the template. Votes on one diagonal belong to one occurrence; for notices,
diagonals next to each other are merged, which bridges inserted or missing
words. Between its first and last vote, an occurrence is then compared word by
word, so that a replaced word costs one run and not all that it is part of. It
counts once enough of the template is found.

Short phrases vote by pairs of words and must occur word for word; notices vote
by runs of four words. Templates are a table, to which a user may add wording of
their own. Everything here is plain DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.common import ascii_lower

#: Phrases that name a licence family.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Sentences by which a work names its licence.
NOTICES = {
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution": "cc",
}
#: Licence texts and file headers that a work repeats as a whole.
TEXTS = {
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
        notice shall be included in all copies or substantial portions of the Software.""",
    "isc-text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd-text": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "apache-2.0-header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "gpl-header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    "mpl-2.0-header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "zlib-text": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
}
#: Templates with up to this many runs of words are sent to every task.
RUNS_TO_SEND = 200_000
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 4
#: Diagonals of a notice at most this far apart are one occurrence.
NEAR = 3
#: Share of a notice's runs that must be found, less one for each word between them that differs.
COVERED = 0.7


def words_of(text: Column) -> Column:
    """Runs of letters and digits, and of all characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def runs(words: Column, at: Column) -> list[Column]:
    """The words of the run that begins at a place; NULL past the end."""
    return [F.get(words, at + k) for k in range(RUN)]


def known_templates(spark: SparkSession) -> DataFrame:
    """(template, label, is_phrase): the phrases, sentences and texts stated above."""
    stated = [*((text, label, True) for text, label in PHRASES.items()), *((text, label, False) for text, label in NOTICES.items()),
              *((text, label, False) for label, text in TEXTS.items())]
    rows = [F.struct(F.lit(text).alias("template"), F.lit(label).alias("label"), F.lit(phrase).alias("is_phrase")) for text, label, phrase in stated]
    return spark.range(1).select(F.inline(F.array(*rows)))


def template_runs(templates: DataFrame) -> DataFrame:
    """(template, wording, label, is_phrase, n_runs, place, pair, word_a, word_b, rest): what the templates' runs look like, by place."""
    words = (templates.select(words_of(F.col("template")).alias("words"), "label", "is_phrase")
             .where(F.size("words") >= F.when(F.col("is_phrase"), 2).otherwise(RUN))
             .withColumn("template", F.xxhash64("words", "label", "is_phrase")))
    n_runs = F.size("words") - F.when(F.col("is_phrase"), 1).otherwise(RUN - 1)
    at = words.withColumn("n_runs", n_runs).withColumn("place", F.explode(F.sequence(F.lit(0), F.col("n_runs") - 1)))
    a, b, c, d = runs(F.col("words"), F.col("place"))
    return at.select("template", F.col("words").alias("wording"), "label", "is_phrase", "n_runs", "place", F.xxhash64(a, b).alias("pair"), a.alias("word_a"), b.alias("word_b"),
                     F.when(~F.col("is_phrase"), F.concat_ws(" ", c, d)).alias("rest"))


def occurrences(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """(doc_id, print, label, is_phrase, first_word, covered) for each place where a template occurs."""
    words = docs.select("doc_id", F.xxhash64("text").alias("print"), words_of(F.col("text")).alias("words")).where(F.size("words") > 1)
    at = words.select("doc_id", "print", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 2)).alias("at"))
    a, b, c, d = runs(F.col("words"), F.col("at"))
    text_runs = at.select("doc_id", "print", "words", "at", F.xxhash64(a, b).alias("pair"), a.alias("a"), b.alias("b"), F.concat_ws(" ", c, d).alias("next"))
    sought = template_runs(templates)
    sought = F.broadcast(sought) if sought.count() <= RUNS_TO_SEND else sought
    same = (F.col("a") == F.col("word_a")) & (F.col("b") == F.col("word_b")) & (F.col("rest").isNull() | (F.col("rest") == F.col("next")))
    diagonal = F.col("at") - F.col("place")
    agreeing = F.filter(F.sequence(F.lit(0), F.size("wording") - 1), lambda k: F.get("words", diagonal + k) == F.get("wording", k))
    votes = text_runs.join(sought, "pair").where(same).select(
        "doc_id", "print", "template", "label", "is_phrase", "n_runs", "place", diagonal.alias("diagonal"), agreeing.alias("agreeing"))
    diagonals = votes.groupBy("doc_id", "print", "template", "label", "is_phrase", "n_runs", "diagonal").agg(
        F.collect_set("place").alias("places"), F.any_value("agreeing").alias("agreeing"))
    along = Window.partitionBy("doc_id", "print", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("is_phrase"), 0).otherwise(NEAR)
    merged = (diagonals.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("occurrence", F.sum("starts").over(along))
              .groupBy("doc_id", "print", "template", "label", "is_phrase", "n_runs", "occurrence")
              .agg(F.min("diagonal").alias("first_word"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                   F.array_distinct(F.flatten(F.collect_list("agreeing"))).alias("agreeing")))
    between = F.filter("agreeing", lambda k: k.between(F.array_min("places"), F.array_max("places") + RUN - 1))
    covered = F.when(F.col("is_phrase"), F.size("places")).otherwise(F.size(between) - RUN + 1) / F.col("n_runs")
    return merged.select("doc_id", "print", "label", "is_phrase", "first_word", covered.alias("covered")).where(
        F.when(F.col("is_phrase"), F.col("covered") == 1).otherwise(F.col("covered") >= COVERED))


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row.

    n_base: places where a phrase occurs; first_word and last_word: the first and
    last of them, counted in words from 0, NULL without any. base_labels: their
    labels; labels: those of notices too; both sorted and joined by commas, empty
    without any. score: the share of a notice that was found, at best; a phrase
    alone counts one half. NULL and empty texts have no words. Repeated rows each
    get their row. Other columns are not read; an empty table gives no rows.

    ``templates`` (template, label, is_phrase) replaces ``known_templates``. A
    phrase needs two words and any other template four; shorter ones and those
    with a NULL are never found.
    """
    templates = (known_templates(docs.sparkSession) if templates is None else templates).dropna(subset=["template", "label", "is_phrase"])
    base = F.col("is_phrase")
    found = occurrences(docs, templates).groupBy(F.col("doc_id").alias("id"), "print").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).alias("first_word"), F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"),
        F.max(F.when(base, 0.5).otherwise(F.col("covered"))).alias("score"))
    sized = docs.select("doc_id", F.xxhash64("text").alias("own_print"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    joined = sized.join(found, sized.doc_id.eqNullSafe(found.id) & (F.col("own_print") == F.col("print")), "left")
    text = lambda name: F.coalesce(F.array_join(F.sort_array(name), ","), F.lit("")).alias(name)
    return joined.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"),
                         F.col("last_word").cast("long"), text("base_labels"), text("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
