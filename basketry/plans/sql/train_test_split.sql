SELECT user_id,
  CASE WHEN (('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT % 10000) < 8000
       THEN 'train' ELSE 'test' END AS split
FROM user_feature_mart
