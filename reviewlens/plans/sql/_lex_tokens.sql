flatten(list_transform(regexp_extract_all(${punct_text}, '[^\t-\r\x1c-\x20\x85\p{Z}]+'),
    lambda t: CASE t WHEN 'cannot' THEN ['can', 'not'] WHEN 'gimme' THEN ['gim', 'me']
                     WHEN 'gonna' THEN ['gon', 'na'] WHEN 'gotta' THEN ['got', 'ta']
                     WHEN 'lemme' THEN ['lem', 'me'] WHEN 'wanna' THEN ['wan', 'na'] ELSE [t] END))
