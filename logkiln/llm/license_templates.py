"""Reference templates for licence detection."""

# Maps each licence's SPDX identifier to its common short notices, its standard file header, and the opening of its
# full text, all as published by the licence's steward.
LICENSE_TEMPLATES = {
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "MPL-1.1": (
        "Mozilla Public License Version 1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an "AS IS" basis, WITHOUT
        WARRANTY OF ANY KIND, either express or implied. See the License for the specific language governing rights and
        limitations under the License.""",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
        "CC0 1.0 Universal",
    ),
    "Artistic-1.0-Perl": ('The "Artistic License"',),
    "Artistic-2.0": ("The Artistic License 2.0",),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ),
    "EPL-1.0": ("Eclipse Public License - v 1.0",),
    "EPL-2.0": ("Eclipse Public License - v 2.0",),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2, November 2002",),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3, 3 November 2008",),
    "LicenseRef-All-Rights-Reserved": (
        "All rights reserved.",
        "Copyright (c) All rights reserved.",
    ),
}

# The BSD licences differ in one clause.
_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
    AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_BSD_THIRD_CLAUSES = {
    2: "",
    3: """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.""",
}
LICENSE_TEMPLATES |= {
    f"BSD-{clauses}-Clause": (
        f"Licensed under the BSD {clauses}-Clause License.",
        _BSD_TEXT.format(third_clause=third),
    )
    for clauses, third in _BSD_THIRD_CLAUSES.items()
}

# The GNU templates differ only in name, version and date.
_GNU_TEXTS = (
    "Licensed under the GNU {name} Public License, version {version}.",
    "GNU {name} Public License Version {version}, {date}",
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
    License as published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
    even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License
    for more details.""",
)
_GNU_LICENSES = {
    "GPL-1.0": ("General", "1", "February 1989"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
LICENSE_TEMPLATES |= {
    spdx_id: tuple(
        text.format(name=name, version=version, date=date) for text in _GNU_TEXTS
    )
    for spdx_id, (name, version, date) in _GNU_LICENSES.items()
}

# The Creative Commons licences are named after their conditions.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
LICENSE_TEMPLATES |= {
    f"CC-{code}-4.0": (
        f"Licensed under CC {code} 4.0.",
        f"Creative Commons {name} 4.0 International License",
    )
    for code, name in _CREATIVE_COMMONS.items()
}
