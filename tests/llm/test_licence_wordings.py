"""Licence notices in wordings that the classifier wasn't trained on. All texts are made up for the tests."""

import pytest

from creaseline.llm.licences import train

ORDINARY = ["Students learn to read and write with their teachers.", "The river is long, and mit is a German word.", "We met them under the bridge in 2019."] * 100

WORDINGS = {
    "SPDX-License-Identifier: MIT": {"MIT"}, "// SPDX-License-Identifier: Apache-2.0": {"Apache"}, "# SPDX-License-Identifier: BSD-2-Clause": {"BSD"},
    "MIT License": {"MIT"}, "Dual licensed under GPLv2 and MIT.": {"GPL", "MIT"}, "Published under the terms of the GNU AGPLv3.": {"AGPL"},
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": {"CC BY-SA"}, "This package is distributed under MPL 2.0": {"MPL"},
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": {"GPL"}, "Content is CC BY-NC 4.0 licensed.": {"CC BY-NC"},
    "Dedicated to the public domain under CC0 1.0": {"CC0"}, "Apache License\nVersion 2.0, January 2004": {"Apache"},
    "This project is not licensed under the Apache License, Version 2.0.": set(), "It is no longer available under the MIT License.": set(),
    "Licensed under the Eclipse Public License, version 2.0.": set(), "Students study at MIT.": set(), "Wir gehen mit dem Hund, und mit der Katze.": set()}


@pytest.fixture(scope="module")
def model():
    return train(ORDINARY)


@pytest.mark.parametrize("text", WORDINGS)
def test_confirmed_families(model, text):
    assert {n["family"] for n in model.notices(text) if n["confirmed"]} == WORDINGS[text]
