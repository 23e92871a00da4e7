"""Full texts and notices by which texts declare their licence, by SPDX identifier."""

from importlib.resources import files

LICENSES = {
    "MIT": [
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "MPL-1.1": [
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
        not use this file except in compliance with the License.""",
    ],
    "CC0-1.0": [
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights
        to this work.""",
    ],
    "AGPL-3.0": [
        """Notwithstanding any other provision of this License, if you modify the Program, your modified version must
        prominently offer all users interacting with it remotely through a computer network (if your version
        supports such interaction) an opportunity to receive the Corresponding Source of your version""",
    ],
    "ISC": ["Released under the ISC License.", "Licensed under the ISC License."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Licensed under the BSD 3-Clause License."],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
LICENSES["MIT"].append("Licensed under the MIT License.")

for kind, short, versions in (("General", "GPL", ("2.0", "3.0")), ("Lesser General", "LGPL", ("2.1", "3.0")),
                              ("Affero General", "AGPL", ("3.0",))):
    for version in versions:
        number = version.removesuffix(".0")
        LICENSES.setdefault(f"{short}-{version}", []).extend([
            f"This work is licensed under the GNU {kind} Public License, version {number}.",
            f"version {number} of the GNU {kind} Public License",
            f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
            {kind} Public License as published by the Free Software Foundation, either version {number} of the License,
            or (at your option) any later version.""",
            f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU
            {kind} Public License version {number} as published by the Free Software Foundation."""])

for code, kind in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                   ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                   ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    LICENSES[f"CC-{code}-4.0"] = [
        f"This work is licensed under a Creative Commons {kind} 4.0 International License.",
        f"Creative Commons {kind} 4.0 International Public License"]
    LICENSES[f"CC-{code}-3.0"] = [
        f"This work is licensed under a Creative Commons {kind} 3.0 Unported License.",
        f"Creative Commons {kind} 3.0 Unported"]

for name, notices in LICENSES.items():
    if any(c.isdigit() for c in name):
        notices.append(f"Licensed under {name}.")
    notices.append(f"SPDX-License-Identifier: {name}")
    text = files(__package__).joinpath("full_texts", f"{name}.txt")
    if text.is_file():
        notices.append(text.read_text(encoding="utf-8"))

#: Words that tell a licence from its relatives.  Those that a notice has itself must be in the passage that it matches.
TELLING = {
    "MIT": ["this permission notice shall be included"],
    "ISC": ["provided that the above copyright notice"],
    "BSD-3-Clause": ["neither the name"],
    "GPL-2.0": ["GNU General Public License", "version 2"],
    "GPL-3.0": ["GNU General Public License", "version 3"],
    "LGPL-2.1": ["Lesser General Public License", "version 2.1"],
    "LGPL-3.0": ["Lesser General Public License", "version 3"],
    "AGPL-3.0": ["Affero General Public License", "version 3"],
    "CC-BY-SA-4.0": ["ShareAlike"],
}
#: Words that only relatives of a licence have.
FOREIGN = {
    "BSD-2-Clause": ["neither the name"],
    "GPL-3.0": ["remote network interaction"],
    "CC-BY-SA-4.0": ["NonCommercial"],
}
