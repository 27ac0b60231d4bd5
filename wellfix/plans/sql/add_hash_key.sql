SELECT sha256(to_json(['well', repo_id, uwi])::VARCHAR) AS id, doc_id, repo_id, uwi FROM flatten_nested
