SELECT source_file, regexp_extract(source_file, '[^.]*$') AS extension, octet_length(file_bytes) AS size_bytes,
       row_number() OVER (ORDER BY source_file) AS file_position
FROM capture_files
WHERE regexp_matches(source_file, '\.(pcap|pcapng)$') AND NOT regexp_matches(source_file, '(^|/)\._[^/]*$')
