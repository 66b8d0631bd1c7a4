"""Licence notices and names that the scanner looks for, as (label, text).

Words in braces tell a notice from similar ones: without them it is not found.
"""

from itertools import product

# Names that mark a licence wherever their words stand together.
NAMES = [
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
]

# Notices as licences ask for them in source files, and one-line statements in common use.
NOTICES = [
    ("mit", "Released under the {MIT} License."),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software."""),
    ("apache", "Licensed under the {Apache} License, Version 2.0."),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""),
    ("gpl", "This work is licensed under the GNU {General} Public License, version 3."),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer."""),
    ("lgpl", "This work is licensed under the GNU {Lesser} General Public License, version 3."),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU {Lesser} General
Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later
version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details."""),
    ("agpl", "This work is licensed under the GNU {Affero} General Public License, version 3."),
    ("agpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {Affero} General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more details."""),
    ("mpl", "Licensed under the {Mozilla} Public License, version 2.0."),
    ("mpl", "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. 2.0."),
    ("mpl", """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("epl", """This program and the accompanying materials are made available under the terms of the {Eclipse} Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("isc", "Released under the {ISC} License."),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd", "Released under the {BSD} License."),
    ("zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions"""),
    ("boost", "Distributed under the {Boost} Software License, Version 1.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc0", "Licensed under {CC0} 1.0."),
    ("cc0", "This work is licensed under the Creative Commons {CC0} 1.0 Universal License."),
    ("cc0", "This work is marked with {CC0} 1.0 Universal."),
    ("cc0", "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this work."),
    ("cc0", """To the extent possible under law, the author(s) have {dedicated all copyright} and related and neighboring rights to this
software to the public domain worldwide."""),
]

# Conditions of Creative Commons licences, in the spellings of their versions.
_CONDITIONS = {
    "nc": ["NonCommercial", "Non-Commercial"],
    "sa": ["ShareAlike", "Share Alike"],
    "nd": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
}
for _codes in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
    _label = "-".join(("cc-by", *_codes))
    NOTICES.append((_label, f"Licensed under CC {{{'-'.join(('BY', *_codes))}}} 4.0."))
    for _spelled in product(*(_CONDITIONS[c] for c in _codes)):
        for _version in ("4.0 International", "3.0 Unported"):
            NOTICES.append((_label, f"This work is licensed under the Creative Commons {{{'-'.join(('Attribution', *_spelled))}}} {_version} License."))
