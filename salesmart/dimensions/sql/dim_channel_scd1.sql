SELECT {{trim: channel_id}} AS channel_id, {{label: channel_name}} AS channel_name,
    {{label: channel_group}} AS channel_group
FROM ref_channel WHERE {{trim: channel_id}} NOT IN ('', 'UNKNOWN', 'N/A')
QUALIFY {{latest: trim(channel_id, ' ')}}
