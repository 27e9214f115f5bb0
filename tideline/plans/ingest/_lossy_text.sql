-- The current row's record_value as text, with U+FFFD for each broken UTF-8 sequence.
SELECT coalesce(
    try(decode(record_value)),
    array_to_string(
        [
            coalesce(try(decode(unhex(bytes))), chr(65533))
            FOR bytes IN regexp_extract_all(
                hex(record_value),
                '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}'
                || '|..'
            )
        ],
        ''
    )
)
