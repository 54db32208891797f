"""Text templates for detecting common licences, keyed by SPDX identifier."""

import re
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from twintext.runtime import create_local_dataframe

PROPRIETARY = "LicenseRef-Proprietary"

# Common one-line notices and the licence names substituted into them.
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
)
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense",),
}

# Standard licence headers and grant clauses.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {0}General Public License as published by the Free Software Foundation, either "
    "version {1} of the License, or (at your option) any later version. This program is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
    "{0}General Public License for more details."
)
_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
    'CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero ", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        'to in writing, software distributed under the License is distributed on an "AS IS" '
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
        "License for the specific language governing permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(
        "Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior "
        "written permission. "
    ),
    "GPL-2.0": _GNU_HEADER.format("", "2"),
    "GPL-3.0": _GNU_HEADER.format("", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        'permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR '
        "DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES "
        "OF MERCHANTABILITY AND FITNESS."
    ),
    "LGPL-2.1": _GNU_HEADER.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser ", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        'all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", '
        "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software, either in "
        "source code form or as a compiled binary, for any purpose, commercial or non-commercial, "
        "and by any means."
    ),
    PROPRIETARY: "All rights reserved.",
}

# Closing clauses appended to the text above to form the full text of each short licence.
_BSD_ENDING = (
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT_ENDING = (
    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
    "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS {}BE LIABLE FOR ANY CLAIM, DAMAGES "
    "OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF "
    "OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ENDINGS = {
    "BSD-2-Clause": _BSD_ENDING,
    "BSD-3-Clause": _BSD_ENDING,
    "ISC": (
        "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
        "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
        "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING "
        "OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
    "MIT": _MIT_ENDING.format("OR COPYRIGHT HOLDERS "),
    "Unlicense": (
        "In jurisdictions that recognize copyright laws, the author or authors of this software "
        "dedicate any and all copyright interest in the software to the public domain. We make "
        "this dedication for the benefit of the public at large and to the detriment of our heirs "
        "and successors. We intend this dedication to be an overt act of relinquishment in "
        "perpetuity of all present and future rights to this software under copyright law. THE "
        'SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
        + _MIT_ENDING.format("")
    ),
}

# Regex replacements that derive three licence texts from closely related licences.
_GPL_TO_AGPL = {
    "29 June 2007": "19 November 2007",
    "a free, copyleft license for software and other kinds of works": (
        r"\g<0>, specifically designed to ensure cooperation with the community in the case of "
        "network server software"
    ),
    "To protect your rights, we need.*?(?=Developers that use)": "",
    "For the developers' and authors' protection.*?(?=The precise terms)": (
        "The GNU General Public License is designed specifically to ensure that, in such cases, "
        "the modified source code becomes available to the community. It requires the operator of "
        "a network server to provide the source code of the modified version running there to the "
        "users of that server. Therefore, public use of a modified version, on a publicly "
        "accessible server, gives the public access to the source code of the modified version. "
    ),
    "Use with the GNU Affero General Public License": (
        "Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any "
        "other provision of this License, if you modify the Program, your modified version must "
        "prominently offer all users interacting with it remotely through a computer network (if "
        "your version supports such interaction) an opportunity to receive the Corresponding "
        "Source of your version by providing access to the Corresponding Source from a network "
        "server at no charge, through some standard or customary means of facilitating copying of "
        "software"
    ),
    "but the special requirements of.*?the combination as such": "",
    "GNU General Public": "GNU Affero General Public",
    "If the program does terminal interaction.*?(?=You should also get)": "",
    "does not permit incorporating your program.*": "",
}
_BY_SA_TO_BY = {
    "Attribution-ShareAlike": "Attribution",
    "BY-SA Compatible License means.*?this Public License": "",
    "License Elements means.*?Attribution and ShareAlike": "",
    "Additional offer from the Licensor.*?You apply": "",
    r"ShareAlike\. ?In addition to the conditions.*?(?=Section 4)": (
        "If You Share Adapted Material You produce, the Adapter's License You apply must not "
        "prevent recipients of the Adapted Material from complying with this Public License. "
    ),
}
_BY_TO_BY_NC = {
    r"Attribution 4\.0": "Attribution-NonCommercial 4.0",
    "Share means to provide": (
        "NonCommercial means not primarily intended for or directed towards commercial advantage "
        "or monetary compensation. For purposes of this Public License, the exchange of the "
        "Licensed Material for other material subject to Copyright and Similar Rights by digital "
        "file-sharing or similar means is NonCommercial provided there is no payment of monetary "
        r"compensation in connection with the exchange. \g<0>"
    ),
    "in whole or in part|and Share Adapted Material|the contents of the database(?=;)": (
        r"\g<0> for NonCommercial purposes only"
    ),
    "any right to collect such royalties": (
        r"\g<0>, including when the Licensed Material is used other than for NonCommercial purposes"
    ),
}


def load_full_texts() -> dict[str, str]:
    """Load the full text of each licence. The texts are for matching only, not for legal use.

    Older versions are included so they are not misclassified as newer ones.
    """
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in (files(__package__) / "license_texts").iterdir()
    }
    texts["AGPL-3.0"] = _apply_replacements(texts["GPL-3.0"], _GPL_TO_AGPL)
    texts["CC-BY-4.0"] = _apply_replacements(texts["CC-BY-SA-4.0"], _BY_SA_TO_BY)
    texts["CC-BY-NC-4.0"] = _apply_replacements(texts["CC-BY-4.0"], _BY_TO_BY_NC)
    return texts | {
        license_id: f"{TEXTS[license_id]} {ending}"
        for license_id, ending in _ENDINGS.items()
    }


def _apply_replacements(text: str, replacements: dict[str, str]) -> str:
    text = " ".join(text.split())
    for pattern, replacement in replacements.items():
        text, n_replaced = re.subn(pattern, replacement, text)
        if not n_replaced:
            raise ValueError(f"the licence text lacks {pattern!r}")
    return text


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Build a (``license``, ``text``) DataFrame of full texts, headers, notices and SPDX tags."""
    full_texts = load_full_texts()
    # LGPL-3.0 only adds permissions to GPL-3.0, so one file often contains both.
    texts = [
        *full_texts.items(),
        ("LGPL-3.0", full_texts["LGPL-3.0"] + full_texts["GPL-3.0"]),
        *TEXTS.items(),
    ]
    notices = [
        (license_id, notice.format(name))
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_TEMPLATES
    ]
    tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _LICENSE_NAMES
    ]
    return create_local_dataframe(
        spark, [*texts, *notices, *tags], "license string, text string"
    )
