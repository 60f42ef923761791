"""Finding licence notices in documents by their likeness to licence templates."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.tables import source_table

WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License."""


def gnu_header(name: str, version: int) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""


#: Notices by which a text states its licence, and licences' own texts and file headers, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("MIT", MIT),
    ("BSD-2-Clause", f"{BSD} {WARRANTY}"),
    ("BSD-3-Clause", f"{BSD} {ENDORSEMENT} {WARRANTY}"),
    ("Apache-2.0", APACHE),
    ("GPL-2.0", gnu_header("GNU General Public License", 2)),
    ("GPL-3.0", gnu_header("GNU General Public License", 3)),
    ("LGPL-3.0", gnu_header("GNU Lesser General Public License", 3)),
    ("AGPL-3.0", gnu_header("GNU Affero General Public License", 3)),
)
LIKENESS = 0.8
#: Words that many texts have, alone or within others. They are the last to look for.
COMMON = "a an and any are as at be by for in is may nc not of or sa the this to under with work".split()


def template_table(templates: tuple[tuple[str, str], ...] = TEMPLATES) -> list[tuple[str, list[tuple[str, str]]]]:
    """Name and distinct word bigrams of each template."""
    cut = [(name, [w for w in re.split(r"[\W_]+", text.lower()) if w]) for name, text in templates]
    return [(name, list(dict.fromkeys(zip(w, w[1:], strict=False)))) for name, w in cut]


def needed_words(table: list[tuple[str, list[tuple[str, str]]]], reach: float) -> list[str]:
    """Words of which every text like a template has one.

    Such a text can lack only some of the template's bigrams, so words that are in more than those can't all be missing.
    """
    chosen: list[str] = []
    for _, grams in table:
        lacking = len(grams) - math.ceil(len(grams) / reach - 1e-9)
        for word in sorted({w for g in grams for w in g}, key=lambda w: (w not in chosen, w in COMMON, -len(w), w)):
            if sum(a in chosen or b in chosen for a, b in grams) > lacking:
                break
            if word not in chosen:
                chosen.append(word)
    return chosen


def bound(steps: tuple[tuple[str, str], ...], result: str) -> str:
    """SQL of ``result``, which names the steps' values. Each is computed once; columns would be merged and computed again."""
    for name, value in reversed(steps):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  likeness: float = LIKENESS) -> DataFrame:
    """Passages that state a licence: ``doc_id``, ``line_no`` (from 0), ``license``, ``likeness``, ``line``.

    A passage is a run of neighbouring sentences, which also end with their line; ``line_no`` is its first line and
    ``line`` holds all lines it touches. Its likeness to a template is the Dice coefficient of their sets of word
    bigrams. That can only reach ``likeness`` if it has a certain share of the template's bigrams, so most
    documents are compared with no template, and runs start and end where some of the bigrams are. Of overlapping
    passages the one with most bigrams in common, less those that differ, stays; of equals, the first template's.
    NULL and empty texts have no such passages.
    """
    table = template_table(templates)
    reach = (2 - likeness) / likeness
    pairs = ", ".join(f"struct({no} AS no, '{name}' AS name, array({', '.join(f"xxhash64('{a}', '{b}')" for a, b in grams)}) AS grams)"
                      for no, (name, grams) in enumerate(table))
    needed = ", ".join(f"'{w}'" for w in needed_words(table, reach))
    some = F.expr(bound((("low", "lower(text)"),), f"exists(array({needed}), w -> contains(low, w))"))
    compared = bound((
        ("lines", "split(text, '\n')"),
        ("units", r"""filter(flatten(transform(lines, (l, i) -> transform(split(l, r'(?<=[.!?;:])\s+'), s -> struct(i AS line,
            filter(split(lower(s), r'[^\p{L}\p{N}]+'), w -> w <> '') AS words)))), u -> size(u.words) > 0)"""),
        ("words", "flatten(units.words)"),
        ("grams", "zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b))"),
        ("own", "array_distinct(grams)"),
        ("near", f"filter(array({pairs}), t -> size(array_intersect(own, t.grams)) >= size(t.grams) / {reach} - 1e-9)"),
    ), "if(size(near) > 0, array(struct(lines, units, grams, near)), slice(array(struct(lines, units, grams, near)), 1, 0))")
    # An outer explode, since Spark would compute the array of an inner one twice, to see whether it is empty.
    found = (docs.select("doc_id", "text").where(some).select("doc_id", F.explode_outer(F.expr(compared)).alias("d"))
             .where("d IS NOT NULL").select("doc_id", "d.*"))
    # A run ends among the next few sentences that share bigrams, as each has a word: time grows with the text, not its square.
    runs = """flatten(transform(near, t -> flatten(transform(array(filter(spans, u ->
        arrays_overlap(slice(grams, greatest(u.a, 1), u.b - u.a + 1), t.grams))), hit -> flatten(transform(hit, (x, i) ->
        transform(filter(slice(hit, i + 1, 3 * size(t.grams) + 1), y -> y.b - x.a <= 3 * size(t.grams) + 1), y ->
        transform(array(array_distinct(slice(grams, x.a + 1, y.b - x.a - 1))), g -> struct(size(g) + size(t.grams) AS both,
        size(array_intersect(g, t.grams)) AS same, t.no AS no, t.name AS name, x.unit AS first, y.unit AS last))[0])))))))"""
    best = bound((
        ("unit_of", "flatten(transform(units, (u, i) -> transform(u.words, w -> i)))"),
        ("starts", "filter(sequence(0, size(unit_of) - 1), k -> k = 0 OR unit_of[k] <> unit_of[greatest(k - 1, 0)])"),
        ("spans", "transform(starts, (a, i) -> struct(i AS unit, a AS a, a + size(units[i].words) AS b))"),
        ("ranked", f"""array_sort(transform(filter({runs}, r -> 2 * r.same / r.both >= {likeness}), r -> struct(
            r.both / 2 - 2 * r.same AS rank, r.no AS no, r.first AS first, r.last AS last, r.name AS name,
            2 * r.same / r.both AS likeness)))"""),
    ), """transform(aggregate(ranked, slice(ranked, 1, 0), (kept, r) ->
        if(exists(kept, k -> k.first <= r.last AND r.first <= k.last), kept, concat(kept, array(r)))), r ->
        struct(units[r.first].line AS line_no, r.name AS license, r.likeness AS likeness, array_join(slice(lines,
        units[r.first].line + 1, units[r.last].line - units[r.first].line + 1), '\n') AS line))""")
    return (found.select("doc_id", F.explode_outer(F.expr(best)).alias("r")).where("r IS NOT NULL")
            .select("doc_id", "r.*"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(source_table(spark, source_dir, "documents"))
