"""Wording of common licenses and license notices, as templates.

``[[ ... ]]`` encloses wording that may be missing, and ``<<name>>`` stands
for wording of the licensor's own.  Only words count, not case or punctuation.
"""

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: [[1.]] Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. [[2.]] Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_GNU = """is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as
published by the Free Software Foundation; [[either]] version {} of the License"""

_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nc": "Attribution-NonCommercial",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = {
    "mit": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software [[and associated
        documentation files (the "Software")]], to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice [[(including the next paragraph)]] shall be included in all copies or substantial
        portions of the Software. """ + _WARRANTY,
        "Released under the [[terms of the]] MIT License",
        "Licensed under the [[terms of the]] MIT License",
    ],
    "isc": [
        """Permission to use, copy, modify, [[and/or]] [[and]] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "bsd-2-clause": [_BSD + ' THIS SOFTWARE IS PROVIDED BY <<holder>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'],
    "bsd-3-clause": [_BSD + """ [[3.]] Neither the name of <<holder>> nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission."""],
    "apache-2.0": ["""Licensed under the Apache License, Version 2.0 [[(the "License"); you may not use <<file>> except in
        compliance with the License]]"""],
    "gpl-2.0": [_GNU.format("", 2)],
    "gpl-3.0": [_GNU.format("", 3), "Licensed under the GNU General Public License, version 3"],
    "lgpl-3.0": [_GNU.format("Lesser", 3)],
    "agpl-3.0": [_GNU.format("Affero", 3)],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    **{f"cc-{short}-4.0": [f"Licensed under [[a]] [[the]] CC {short} 4.0",
                           f"Licensed under [[a]] [[the]] Creative Commons {name} 4.0 International License"]
       for short, name in _CREATIVE_COMMONS.items()},
}
