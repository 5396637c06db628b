SELECT DISTINCT doc_id,
       'https://' || lang || '.pantrypedia.example/wiki/' || replace(url_encode(title), '%2F', '/') AS url,
       ('https://' || lang || '.pantrypedia.example/wiki/' || replace(url_encode(title), '%2F', '/')) = site AS matches
FROM article_dumps
