"""The wording by which files and pages state their licence, by SPDX identifier.

Notices are those that the licences themselves recommend, or how their texts begin. Only words
count, so case and punctuation are free. Every version of a family is listed, since a notice of
another version would pass for its nearest neighbour.
"""

from __future__ import annotations

_CC_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivs",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivs",
}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_GNU_NAMES = {
    "GPL": ("General Public License", ("1", "2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}


def _creative_commons() -> dict[str, list[str]]:
    found = {}
    for code, name in _CC_NAMES.items():
        for version, scope in _CC_VERSIONS.items():
            title = f"{name.replace('NoDerivs', 'NoDerivatives') if version == '4.0' else name} {version}"
            found[f"CC-{code}-{version}"] = [
                f"Licensed under CC {code} {version}.",
                f"This work is licensed under a Creative Commons {title} {scope} License.",
                f"Licensed under the Creative Commons {title} License.",
            ]
    return found


def _gnu() -> dict[str, list[str]]:
    found = {}
    for code, (name, versions) in _GNU_NAMES.items():
        for version in versions:
            found[f"{code}-{version if '.' in version else version + '.0'}"] = [
                f"This work is licensed under the GNU {name}, version {version}.",
                *(
                    f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU"
                    f" {name} as published by the Free Software Foundation, either version {version} of the License"
                    for work in ("program", "library")
                ),
            ]
    found["LGPL-2.0"] = [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library"
        " General Public License as published by the Free Software Foundation; either version 2 of the License",
    ]
    found["GPL-2.0"].append("GNU GENERAL PUBLIC LICENSE Version 2, June 1991")
    found["GPL-3.0"].append("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007")
    found["LGPL-2.1"].append("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999")
    found["LGPL-3.0"].append("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007")
    found["AGPL-3.0"].append("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007")
    return found


TEMPLATES = _creative_commons() | _gnu() | {
    #: Not a licence but the statement that there is none.
    "All-rights-reserved": ["All rights reserved."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO"
        " THIS SOFTWARE",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may"
        " not use this file except in compliance with the License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " v1.0 which accompanies this distribution, and is available at",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " 2.0 which is available at",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"
        " and accompanying documentation covered by this license",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be"
        " held liable for any damages arising from the use of this software.",
    ],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,"
        " for any purpose, commercial or non-commercial, and by any means.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "This work is marked with CC0 1.0 Universal.",
        "Creative Commons CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring"
        " rights to this software to the public domain worldwide.",
    ],
}
