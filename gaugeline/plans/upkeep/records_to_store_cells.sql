SELECT msg_partition, msg_offset, date AS row_key, 'info' AS cell_family,
       unnest(['date', 'location', 'min_temp', 'max_temp', 'rainfall']) AS qualifier,
       unnest([hex(date), hex(location)] || [
           if(isnan(x), '7FF8000000000000', hex(x::BIT::BLOB)) FOR x IN [min_temp, max_temp, rainfall]
       ]) AS cell_hex
FROM feed_records
