-- uses: combine_sources
SELECT * EXCLUDE (source, item_index) FROM combine_sources WHERE source = 'SSI'
