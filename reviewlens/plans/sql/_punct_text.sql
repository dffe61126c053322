regexp_replace(${links_text}, '[^\p{L}\p{N}_\t-\r\x1c-\x20\x85\p{Z}]', '', 'g')
